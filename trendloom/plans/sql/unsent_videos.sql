SELECT video_id, poll_id, fetched_at, title, count(DISTINCT poll_id) OVER (PARTITION BY video_id) AS polls
FROM answer_entries ANTI JOIN topic_messages ON encode(video_id) = msg_key
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, poll_id, list_position) = 1
