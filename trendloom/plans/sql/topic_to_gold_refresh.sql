SELECT video_id, trim(lower(title), ' ') AS title, trim(channel, ' ') AS channel, niche, published_at, views, likes,
    epoch(TIMESTAMP '2024-01-31' - date_trunc('second', published_at)) / 3600 AS hours_since_publish,
    likes / nullif(views, 0) AS engagement_rate,
    0.5 * (views / nullif(hours_since_publish, 0)) + 0.3 * engagement_rate + 0.2 * ln(views + 1e0) AS trend_score,
    CASE
        WHEN hours_since_publish <= 1 THEN 'last_1h'
        WHEN hours_since_publish <= 6 THEN 'last_6h'
        WHEN hours_since_publish <= 24 THEN 'last_24h'
        ELSE 'older'
    END AS time_bucket
FROM (
    SELECT * FROM usable_messages
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY received_at, partition_no, msg_offset) = 1
) firsts
WHERE firsts.title IS NOT NULL AND published_at IS NOT NULL
