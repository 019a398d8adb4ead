SELECT partition_no, msg_offset, video_id, title, channel, published_at, views, likes, niche, ingestion_time
FROM message_events
