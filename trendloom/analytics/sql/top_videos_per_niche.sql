SELECT niche, row_number() OVER (PARTITION BY niche ORDER BY views DESC, video_id)::INT AS place, video_id, title, channel, views
FROM (
    SELECT * FROM video_snapshots
    WHERE video_id IS NOT NULL AND niche IS NOT NULL AND views >= 0
    QUALIFY row_number() OVER (PARTITION BY niche, video_id ORDER BY views DESC, snapshot_id) = 1
)
QUALIFY place <= 10
