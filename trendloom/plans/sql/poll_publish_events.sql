SELECT run_id, video_id AS msg_key, video_id, title, channel, published_at, views, likes, niche, ingestion_time
FROM answer_entries JOIN search_hits USING (poll_id, video_id)
QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY fetched_at, poll_id, answer_entries.list_position) = 1
