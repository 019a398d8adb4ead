SELECT video_id, received_at AS discovered_at, niche, channel, views, coalesce(videos, 0) AS channel_videos, channel_avg_views
FROM usable_snapshots
LEFT JOIN (SELECT channel, count(*) AS videos, avg(views) AS channel_avg_views FROM silver GROUP BY channel) USING (channel)
WHERE video_id NOT IN (SELECT video_id FROM silver)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY received_at, snapshot_id) = 1
