WITH titled AS (
    SELECT * FROM readings
    WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, ingestion_time ORDER BY snapshot_id DESC) = 1
),
paced AS (
    SELECT *, CASE WHEN title = lag(title) OVER by_time
        THEN (views - lag(views) OVER by_time) / (epoch(ingestion_time - lag(ingestion_time) OVER by_time) / 3600)
    END AS steady_pace
    FROM titled
    WINDOW by_time AS (PARTITION BY video_id ORDER BY ingestion_time)
)
SELECT video_id, ingestion_time AS seen_at, lag(title) OVER in_turn AS old_title, title AS new_title,
    lag(steady_pace) OVER in_turn AS views_per_hour_before, lead(steady_pace) OVER in_turn AS views_per_hour_after
FROM paced
WINDOW in_turn AS (PARTITION BY video_id ORDER BY ingestion_time)
QUALIFY old_title != new_title
