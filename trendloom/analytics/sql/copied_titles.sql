WITH uploads AS (
    SELECT *, first(channel) OVER by_upload AS first_channel, first(video_id) OVER by_upload AS first_video_id
    FROM valid_videos
    WHERE channel IS NOT NULL AND len(regexp_extract_all(lower(title), '\pL{2,}')) >= 3
    WINDOW by_upload AS (PARTITION BY title ORDER BY published_at, video_id)
)
SELECT title, first_video_id, first_channel, min(published_at) AS first_published_at,
    count(*) FILTER (channel != first_channel) AS copies, count(DISTINCT channel) - 1 AS copying_channels,
    sum(views) FILTER (channel != first_channel) / nullif(sum(views), 0) AS copied_view_share
FROM uploads
GROUP BY title, first_video_id, first_channel
HAVING copies > 0
