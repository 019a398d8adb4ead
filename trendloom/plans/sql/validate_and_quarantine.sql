SELECT * EXCLUDE (reason), if(reason IS NULL, 'valid', 'quarantine') AS destination, reason AS validation_error
FROM (
    SELECT *,
        CASE
            WHEN video_id IS NULL THEN 'missing_video_id'
            WHEN title IS NULL THEN 'missing_title'
            WHEN views < 0 THEN 'negative_views'
            WHEN likes < 0 THEN 'negative_likes'
            WHEN published_at IS NULL THEN 'missing_published_at'
            WHEN views IS NULL THEN 'missing_views'
            WHEN likes IS NULL THEN 'missing_likes'
        END AS reason
    FROM silver
)
