WITH sightings AS (
    SELECT * FROM snapshots
    WHERE video_id IS NOT NULL AND title IS NOT NULL AND ingestion_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, ingestion_time ORDER BY snapshot_id DESC) = 1
),
changes AS (
    SELECT * FROM sightings QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY ingestion_time)
)
SELECT video_id, (row_number() OVER by_time)::INT AS version_no, title, ingestion_time AS valid_from,
    lead(ingestion_time) OVER by_time AS valid_to, lead(ingestion_time) OVER by_time IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY video_id ORDER BY ingestion_time)
