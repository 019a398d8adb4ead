WITH usable AS (
    SELECT partition_no, msg_offset,
        CASE
            WHEN row_number() OVER (PARTITION BY video_id ORDER BY received_at, partition_no, msg_offset) > 1 THEN 'repeat'
            WHEN title IS NULL OR published_at IS NULL THEN 'quarantined'
            ELSE 'scored'
        END AS fate
    FROM usable_messages
)
SELECT received_at::DATE AS received_date, count(*) AS messages,
    count(*) FILTER (body IS NULL) AS broken,
    count(*) FILTER (body IS NOT NULL AND fate IS NULL) AS unusable,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'scored') AS scored,
    count(*) FILTER (fate = 'repeat') AS repeats
FROM messages LEFT JOIN usable USING (partition_no, msg_offset)
GROUP BY received_date
