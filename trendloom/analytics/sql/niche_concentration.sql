WITH channels AS (
    SELECT niche, channel, sum(views) AS views FROM valid_videos WHERE niche IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, sum(views) OVER (PARTITION BY niche) AS total, sum(views) OVER by_size AS held, row_number() OVER by_size AS place
    FROM channels
    WINDOW by_size AS (PARTITION BY niche ORDER BY views DESC, channel)
)
SELECT niche, count(*) AS channels, sum(views)::BIGINT AS total_views, arg_min(channel, place) AS top_channel,
    max(views / total) AS top_share, sum(pow(views / total, 2)) AS concentration,
    min(place) FILTER (2 * held >= total) AS channels_for_half
FROM ranked
WHERE total > 0
GROUP BY niche
