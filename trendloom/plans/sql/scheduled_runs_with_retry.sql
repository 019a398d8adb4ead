WITH runs(run_no, starts, ends) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-01-11'), (2, '2024-01-11', '2024-01-21'), (3, '2024-01-21', 'infinity')
),
marks AS (SELECT *, (SELECT max(published_at) FROM usable_messages WHERE received_at < starts) AS newest FROM runs),
judged AS (
    SELECT usable_messages.*, coalesce(published_at <= newest - INTERVAL 1 HOUR, false) AS late
    FROM usable_messages JOIN marks ON received_at >= starts AND received_at < ends
),
kept AS (
    SELECT *, title IS NOT NULL AND published_at IS NOT NULL AS complete
    FROM judged
    WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY received_at, partition_no, msg_offset) = 1
)
SELECT run_no,
    (SELECT count(*) FROM messages WHERE received_at < ends) AS bronze_rows,
    (SELECT count(*) FROM judged WHERE received_at < ends AND late) AS late_rows,
    (SELECT count(*) FROM kept WHERE received_at < ends) AS silver_rows,
    (SELECT count(*) FROM kept WHERE received_at < ends AND NOT complete) AS quarantine_rows,
    (SELECT count(*) FROM kept WHERE received_at < ends AND complete) AS trending_rows,
    (SELECT coalesce(sum(views), 0)::BIGINT FROM kept WHERE received_at < ends AND complete) AS trending_views
FROM runs
