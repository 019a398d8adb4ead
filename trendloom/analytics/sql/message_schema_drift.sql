WITH fields AS (
    SELECT received_at, field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer'
            ELSE 'decimal'
        END AS json_type
    FROM messages, json_each(body) field
    QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
    json_type = 'integer' AND field_name IN ('views', 'likes')
        OR json_type = 'string' AND field_name IN ('video_id', 'title', 'channel', 'published_at', 'niche', 'ingestion_time')
        AS expected
FROM fields
GROUP BY field_name, json_type
