SELECT *, view_gain / (epoch(to_time - from_time) / 3600) AS views_per_hour, view_gain < 0 OR like_gain < 0 AS counter_fell
FROM (
    SELECT video_id, lag(ingestion_time) OVER by_time AS from_time, ingestion_time AS to_time,
        views - lag(views) OVER by_time AS view_gain, likes - lag(likes) OVER by_time AS like_gain
    FROM counted_readings
    WINDOW by_time AS (PARTITION BY video_id ORDER BY ingestion_time)
)
WHERE from_time IS NOT NULL
