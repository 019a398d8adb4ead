WITH paced AS (
    SELECT niche, video_id, ingestion_time AS last_read, views,
        (views - lag(views) OVER video) / ((epoch_us(ingestion_time) - epoch_us(lag(ingestion_time) OVER video)) / 3600e6)
            AS views_per_hour
    FROM counted_readings
    WHERE ingestion_time <= '2024-01-31'
    WINDOW video AS (PARTITION BY video_id ORDER BY ingestion_time)
    QUALIFY lead(ingestion_time) OVER video IS NULL
)
SELECT *, row_number() OVER (PARTITION BY niche ORDER BY unseen_views DESC, video_id)::INT AS place
FROM (SELECT *, views_per_hour * ((epoch_us(TIMESTAMP '2024-01-31') - epoch_us(last_read)) / 3600e6) AS unseen_views FROM paced)
WHERE niche IS NOT NULL AND views_per_hour > 0
QUALIFY place <= 50
