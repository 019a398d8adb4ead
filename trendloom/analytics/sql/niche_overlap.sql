WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY niche) AS videos
    FROM (SELECT DISTINCT video_id, trim(lower(niche), ' ') AS niche FROM snapshots WHERE video_id IS NOT NULL AND niche IS NOT NULL)
)
SELECT a.niche AS niche_a, b.niche AS niche_b, a.videos AS videos_a, b.videos AS videos_b, count(*) AS shared_videos,
    count(*) / (a.videos + b.videos - count(*)) AS overlap
FROM members a JOIN members b ON a.video_id = b.video_id AND a.niche < b.niche
GROUP BY a.niche, b.niche, a.videos, b.videos
