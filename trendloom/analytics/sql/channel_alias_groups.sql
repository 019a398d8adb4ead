WITH RECURSIVE uses AS (SELECT * FROM snapshots WHERE trim(video_id, ' ') != '' AND channel != ''),
video_names AS (SELECT DISTINCT video_id, channel FROM uses),
links AS (SELECT DISTINCT a.channel, b.channel AS other FROM video_names a JOIN video_names b USING (video_id)),
reachable AS (
    SELECT channel, other FROM links
    UNION
    SELECT reachable.channel, links.other FROM reachable JOIN links ON links.channel = reachable.other
)
SELECT reachable.channel, first(other ORDER BY received_at DESC, snapshot_id DESC) AS current_name,
    count(DISTINCT other) AS group_names, count(DISTINCT video_id) AS group_videos
FROM reachable JOIN uses ON uses.channel = reachable.other
GROUP BY reachable.channel
