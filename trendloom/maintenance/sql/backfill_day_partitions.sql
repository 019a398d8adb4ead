SELECT ingestion_time::DATE AS ingestion_date, count(DISTINCT snapshot_id) AS readings, count(DISTINCT video_id) AS videos,
    max(views) AS max_views, max(received_at) >= '2024-01-16' AS backfilled
FROM readings
GROUP BY ingestion_date
