SELECT *, views / baseline_views AS multiple
FROM (
    SELECT video_id, channel, published_at, views,
        (count(*) OVER recent)::INT AS baseline_videos, median(views) OVER recent AS baseline_views
    FROM valid_videos
    WHERE channel IS NOT NULL
    WINDOW recent AS (PARTITION BY channel ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
WHERE baseline_videos >= 3 AND baseline_views > 0 AND views >= 5 * baseline_views
