SELECT least(seen.ingestion_time, kept.ingestion_time)::DATE AS first_seen_date,
    CASE
        WHEN kept.video_id IS NULL THEN 'missing_in_silver'
        WHEN seen.video_id IS NULL THEN 'missing_in_bronze'
        WHEN kept.ingestion_time > seen.ingestion_time THEN 'stored_later'
        WHEN kept.ingestion_time < seen.ingestion_time THEN 'stored_earlier'
        WHEN kept.ingestion_time IS DISTINCT FROM seen.ingestion_time OR kept.views != seen.views OR kept.likes != seen.likes
            OR kept.title IS DISTINCT FROM seen.title OR kept.channel IS DISTINCT FROM seen.channel
            OR kept.niche IS DISTINCT FROM seen.niche OR kept.published_at IS DISTINCT FROM seen.published_at
            THEN 'values_differ'
        ELSE 'equal'
    END AS finding,
    count(*) AS videos
FROM first_seen seen FULL JOIN silver kept ON kept.video_id = seen.video_id
GROUP BY ALL
