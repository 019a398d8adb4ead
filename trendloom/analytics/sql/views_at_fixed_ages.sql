WITH offsets AS (
    SELECT video_id, age_hours, views, epoch(ingestion_time - upload) - 3600 * age_hours AS past_target
    FROM (
        SELECT *, unnest([1, 6, 24, 168]) AS age_hours, min(published_at) OVER (PARTITION BY video_id) AS upload
        FROM counted_readings
    )
),
nearest AS (
    SELECT video_id, age_hours,
        max(past_target) FILTER (past_target <= 0) AS t0, arg_max(views, past_target) FILTER (past_target <= 0) AS v0,
        min(past_target) FILTER (past_target >= 0) AS t1, arg_min(views, past_target) FILTER (past_target >= 0) AS v1
    FROM offsets
    GROUP BY video_id, age_hours
)
SELECT video_id, age_hours, if(t0 = t1, v0, v0 + (v1 - v0) * -t0 / (t1 - t0)) AS estimated_views
FROM nearest
WHERE t0 IS NOT NULL AND t1 IS NOT NULL
