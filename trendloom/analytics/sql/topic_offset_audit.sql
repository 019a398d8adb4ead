SELECT partition_no, count(*) AS messages, count(*) / sum(count(*)) OVER () AS message_share,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
    count(*) FILTER (octet_length(msg_value) > 0 AND sending > 1) AS resent
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) - 1, 0) AS gap,
        row_number() OVER (PARTITION BY partition_no, msg_value ORDER BY msg_offset) AS sending
    FROM topic_messages
)
GROUP BY partition_no
