WITH closing AS (
    SELECT *, ingestion_time::DATE AS chart_date,
        epoch((chart_date + 1)::TIMESTAMP - date_trunc('second', published_at)) / 3600 AS age
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY video_id, chart_date ORDER BY ingestion_time DESC, snapshot_id DESC) = 1
),
followed AS (
    SELECT *, 0.5 * (views / age) + 0.3 * (likes / views) + 0.2 * ln(views + 1e0) AS score, greatest(next_views - views, 0) AS gain
    FROM closing JOIN (SELECT video_id, chart_date - 1 AS chart_date, views AS next_views FROM closing) USING (video_id, chart_date)
    WHERE age > 0 AND views > 0
)
SELECT chart_date,
    list_sum(list(gain ORDER BY score DESC, video_id)[:20])::BIGINT AS score_gain,
    list_sum(list(gain ORDER BY views DESC, video_id)[:20])::BIGINT AS views_gain,
    list_sum(list(gain ORDER BY gain DESC)[:20])::BIGINT AS best_gain,
    score_gain / nullif(best_gain, 0) AS captured_share
FROM followed
GROUP BY chart_date
