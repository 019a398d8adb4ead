SELECT partition_no, msg_offset, received_at,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_value'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN video_id IS NULL THEN 'missing_video_id'
        WHEN views IS NULL OR views < 0 THEN 'bad_views'
        WHEN likes IS NULL OR likes < 0 THEN 'bad_likes'
    END AS reject_reason,
    octet_length(msg_value) AS value_bytes
FROM message_events
WHERE reject_reason IS NOT NULL
