SELECT channel, count(*) AS videos, sum(views)::BIGINT AS total_views, sum(likes) / nullif(sum(views), 0) AS engagement_rate,
    median(views) AS median_views, first(video_id ORDER BY views DESC, video_id) AS top_video_id,
    median(gap) AS median_gap_hours, rank() OVER (ORDER BY sum(views) DESC) AS place
FROM (
    SELECT *, (upload - lag(upload) OVER (PARTITION BY channel ORDER BY upload)) / 3600 AS gap
    FROM (SELECT *, floor(epoch(published_at)) AS upload FROM valid_videos WHERE channel IS NOT NULL)
)
GROUP BY channel
