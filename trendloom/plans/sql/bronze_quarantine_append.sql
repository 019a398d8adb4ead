SELECT DISTINCT * EXCLUDE (received_at),
    CASE
        WHEN video_id IS NULL THEN 'missing_video_id'
        WHEN title IS NULL THEN 'missing_title'
        WHEN views < 0 THEN 'negative_views'
        WHEN likes < 0 THEN 'negative_likes'
        WHEN snapshot_id IN (SELECT snapshot_id FROM snapshots WHERE published_at IS NULL) THEN 'missing_published_at'
        WHEN views IS NULL THEN 'missing_views'
        ELSE 'missing_likes'
    END AS validation_error
FROM video_snapshots
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM usable_snapshots WHERE title IS NOT NULL AND published_at IS NOT NULL)
