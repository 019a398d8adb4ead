SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
    count(*) - count(video_id) AS missing_video_id,
    count(*) - count(title) AS missing_title,
    count(*) - count(published_at) AS missing_published_at,
    count(*) - count(*) FILTER (views >= 0) AS bad_views,
    count(*) - count(*) FILTER (likes >= 0) AS bad_likes,
    count(*) - count(video_id || title || published_at) FILTER (views >= 0 AND likes >= 0) AS failed_rows,
    10 * failed_rows > row_count AS alert
FROM snapshots
GROUP BY hour_start
