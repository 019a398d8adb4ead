WITH runs AS (
    SELECT *, 1 + (received_at >= '2024-01-11')::INT + (received_at >= '2024-01-21')::INT AS run_no FROM usable_messages
),
judged AS (
    SELECT *, coalesce(
        published_at + INTERVAL 1 HOUR <= (SELECT max(published_at) FROM runs earlier WHERE earlier.run_no < runs.run_no), false
    ) AS is_late
    FROM runs
)
SELECT video_id, partition_no, msg_offset, views, likes,
    CASE
        WHEN run_no = 3 THEN 'new'
        WHEN NOT is_late THEN 'kept'
        WHEN bool_or(run_no < 3 AND NOT is_late) OVER (PARTITION BY video_id) THEN 'replaced'
        ELSE 'recovered'
    END AS origin,
    title IS NOT NULL AND published_at IS NOT NULL AS in_gold
FROM judged
WHERE run_no < 3 OR NOT is_late
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY received_at, partition_no, msg_offset) = 1
