WITH newer AS (
    SELECT latest_readings.*
    FROM latest_readings JOIN silver USING (video_id)
    WHERE silver.ingestion_time IS NULL OR silver.ingestion_time < latest_readings.ingestion_time
)
SELECT * EXCLUDE (processed_time), 'unchanged' AS merge_action FROM silver ANTI JOIN newer USING (video_id)
UNION ALL
SELECT video_id, silver.title, silver.channel, silver.published_at, newer.views, newer.likes, silver.niche, newer.ingestion_time, 'updated'
FROM silver JOIN newer USING (video_id)
UNION ALL
SELECT video_id, title, channel, published_at, views, likes, niche, ingestion_time, 'inserted'
FROM latest_readings ANTI JOIN silver USING (video_id)
