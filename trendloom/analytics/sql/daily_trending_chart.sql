WITH closing AS (
    SELECT *, ingestion_time::DATE AS chart_date,
        epoch(chart_date + INTERVAL 1 DAY - date_trunc('second', published_at)) / 3600 AS age,
        0.5 * (views / age) + 0.3 * (likes / views) + 0.2 * ln(views + 1e0) AS trend_score
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY ingestion_time::DATE, video_id ORDER BY ingestion_time DESC, snapshot_id DESC) = 1
),
charts AS (
    SELECT chart_date, row_number() OVER (PARTITION BY chart_date ORDER BY trend_score DESC, video_id)::INT AS place,
        video_id, views, trend_score
    FROM closing
    WHERE age > 0 AND views > 0
    QUALIFY place <= 20
)
SELECT today.*, yesterday.place AS previous_place
FROM charts today
LEFT JOIN charts yesterday ON yesterday.video_id = today.video_id AND yesterday.chart_date = today.chart_date - 1
