SELECT row_number() OVER (ORDER BY trend_score DESC, video_id)::INT AS place, video_id, title, niche, views, likes, trend_score
FROM (
    SELECT *,
        epoch(TIMESTAMP '2024-01-31' - date_trunc('second', published_at)) / 3600 AS age,
        0.5 * (views / nullif(age, 0)) + 0.3 * (likes / nullif(views, 0)) + 0.2 * ln(views + 1e0) AS trend_score
    FROM first_seen
)
WHERE title IS NOT NULL AND trend_score IS NOT NULL
QUALIFY place <= 20
