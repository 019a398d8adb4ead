SELECT video_id, milestone, snapshot_id, received_at, views, previous_peak
FROM (
    SELECT *, pow(10, unnest(range(4, 10)))::BIGINT AS milestone, max(views) OVER earlier AS previous_peak
    FROM snapshots
    WHERE video_id IS NOT NULL AND views > 0
    WINDOW earlier AS (PARTITION BY video_id ORDER BY received_at, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE previous_peak < milestone AND milestone <= views
