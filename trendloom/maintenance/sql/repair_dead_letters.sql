WITH rejected AS (
    SELECT partition_no, msg_offset, body,
        CASE
            WHEN video_id IS NULL THEN 'missing_video_id'
            WHEN views IS NULL OR views < 0 THEN 'bad_views'
            WHEN likes IS NULL OR likes < 0 THEN 'bad_likes'
        END AS reject_reason
    FROM message_events
    WHERE body IS NOT NULL AND reject_reason IS NOT NULL
),
fields AS (
    SELECT partition_no, msg_offset, reject_reason, lower(key) AS name, last(value ->> '$' ORDER BY id) AS text
    FROM rejected, json_each(body)
    GROUP BY ALL
),
lenient AS (SELECT partition_no, msg_offset, reject_reason, map(list(name), list(text)) AS event FROM fields GROUP BY ALL)
SELECT partition_no, msg_offset, reject_reason,
    event['video_id'] AS video_id, event['title'] AS title, event['channel'] AS channel, event['published_at'] AS published_at,
    try_cast(regexp_extract(event['views'], '^ *([0-9]+)(\.0+)? *$', 1) AS BIGINT) AS views,
    try_cast(regexp_extract(event['likes'], '^ *([0-9]+)(\.0+)? *$', 1) AS BIGINT) AS likes,
    event['niche'] AS niche, event['ingestion_time'] AS ingestion_time
FROM lenient
WHERE video_id IS NOT NULL AND views >= 0 AND likes >= 0
