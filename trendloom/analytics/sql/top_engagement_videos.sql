SELECT time_bucket,
    row_number() OVER (PARTITION BY time_bucket ORDER BY engagement_rate DESC, views DESC, video_id)::INT AS place,
    video_id, title, views, likes, engagement_rate
FROM valid_videos
WHERE views >= 100
QUALIFY place <= 20
