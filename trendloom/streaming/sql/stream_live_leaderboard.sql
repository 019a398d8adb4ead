WITH newest AS (
    SELECT *, date_diff('second', published_at, ingestion_time) / 3600 AS age,
        0.5 * (views / age) + 0.3 * (likes / views) + 0.2 * ln(views + 1e0) AS trend_score
    FROM readings
    WHERE niche IS NOT NULL AND views > 0 AND age > 0
    QUALIFY row_number() OVER (PARTITION BY niche, video_id ORDER BY ingestion_time DESC, snapshot_id DESC) = 1
)
SELECT niche, row_number() OVER (PARTITION BY niche ORDER BY trend_score DESC, video_id)::INT AS place,
    video_id, ingestion_time, views, trend_score
FROM newest
QUALIFY place <= 10
