WITH RECURSIVE written AS (
    SELECT video_id, min(received_at) AS received_at FROM usable_snapshots GROUP BY video_id
    UNION ALL
    SELECT video_id, min(later.received_at)
    FROM written JOIN usable_snapshots later USING (video_id)
    WHERE later.received_at > written.received_at + INTERVAL 1 HOUR
    GROUP BY video_id
)
SELECT snapshot_id, video_id, title, channel, published_at, views, likes, received_at
FROM usable_snapshots SEMI JOIN written USING (video_id, received_at)
QUALIFY row_number() OVER (PARTITION BY video_id, received_at ORDER BY snapshot_id) = 1
