WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY video_id ORDER BY received_at, snapshot_id) + INTERVAL 6 HOURS AS resumes
    FROM (SELECT DISTINCT * FROM snapshots WHERE video_id IS NOT NULL AND views >= 0)
)
SELECT video_id, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS sightings,
    last(views ORDER BY received_at, snapshot_id) - first(views ORDER BY received_at, snapshot_id) AS view_gain
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY video_id ORDER BY received_at, snapshot_id) AS spell FROM marked)
GROUP BY video_id, spell
