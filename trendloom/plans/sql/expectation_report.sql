WITH layers AS (
    SELECT 'bronze' AS layer, video_id, title, published_at, views, likes FROM snapshots
    UNION ALL
    SELECT 'silver', video_id, title, published_at, views, likes FROM silver
),
verdicts AS (
    SELECT layer,
        unnest(['not_null', 'not_null', 'not_null', 'min_zero', 'min_zero']) AS check_name,
        unnest(['video_id', 'title', 'published_at', 'views', 'likes']) AS column_name,
        unnest([video_id IS NULL, title IS NULL, published_at IS NULL, views < 0, likes < 0]) AS fails
    FROM layers
)
SELECT layer, check_name, column_name, count(fails) AS evaluated, count(*) FILTER (fails) AS unexpected,
    100 * unexpected / nullif(evaluated, 0) AS unexpected_percent, unexpected = 0 AS success
FROM verdicts
GROUP BY layer, check_name, column_name
