WITH known AS (
    SELECT video_id, snapshot_id, received_at AS known_at, views AS known_views
    FROM snapshots
    WHERE views >= 0
    QUALIFY row_number() OVER (PARTITION BY video_id, received_at ORDER BY snapshot_id DESC) = 1
)
SELECT poll_id, list_position, search_hits.video_id, polled_at, snapshot_id, known_at, known_views
FROM search_hits ASOF LEFT JOIN known ON known.video_id = search_hits.video_id AND polled_at >= known_at
