SELECT video_id, title, views, likes, ingestion_time,
    max(views) OVER (PARTITION BY video_id) AS peak_views, count(*) OVER (PARTITION BY video_id) AS messages
FROM usable_messages
WHERE ingestion_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time DESC, partition_no DESC, msg_offset DESC) = 1
