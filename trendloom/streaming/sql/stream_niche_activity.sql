SELECT time_bucket(INTERVAL 10 MINUTES, ingestion_time) AS window_start, niche, count(DISTINCT snapshot_id) AS readings,
    count(DISTINCT video_id) AS videos, max(views) AS max_views
FROM readings
WHERE niche IS NOT NULL
GROUP BY window_start, niche
