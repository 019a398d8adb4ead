WITH chain_valid AS (
    SELECT * FROM usable_messages
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY received_at, partition_no, msg_offset) = 1
        AND title IS NOT NULL AND published_at IS NOT NULL
),
first_sightings AS (
    SELECT *, nullif(epoch(TIMESTAMP '2024-01-31' - date_trunc('second', published_at)) / 3600, 0) AS hours FROM usable_messages
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time NULLS LAST, partition_no, msg_offset) = 1
        AND title IS NOT NULL AND published_at IS NOT NULL
)
SELECT 'channels' AS report, trim(channel, ' ') AS item, sum(views)::DOUBLE AS figure
FROM chain_valid WHERE channel IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'keywords', word, count(*)::DOUBLE
FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(title), '\pL{2,}'))) AS word FROM chain_valid)
ANTI JOIN stop_words USING (word) GROUP BY ALL
UNION ALL (
    SELECT 'trending', video_id, 0.5 * (views / hours) + 0.3 * (likes / nullif(views, 0)) + 0.2 * ln(views::DOUBLE + 1) AS score
    FROM first_sightings WHERE score IS NOT NULL ORDER BY score DESC, video_id LIMIT 20
)
