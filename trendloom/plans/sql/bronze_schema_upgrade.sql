SELECT partition_no, msg_offset, 1 + (received_at >= '2024-01-21')::INT AS schema_version, video_id, views,
    CASE WHEN json_type(body, '$.comments') LIKE '%BIGINT' THEN try_cast(body ->> '$.comments' AS BIGINT) END AS comments,
    CASE WHEN json_type(body, '$.poller.version') LIKE '%BIGINT' THEN try_cast(body ->> '$.poller.version' AS BIGINT) END AS poller_version,
    body ->> '$.poller.region' AS poller_region
FROM message_events
