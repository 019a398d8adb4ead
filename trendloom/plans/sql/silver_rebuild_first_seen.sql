SELECT video_id, title, channel, published_at, views, likes, niche, ingestion_time, snapshot_id FROM first_seen
