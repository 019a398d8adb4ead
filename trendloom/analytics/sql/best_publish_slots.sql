SELECT niche, publish_weekday, publish_hour, count(*) AS videos, median(views) AS median_views,
    median(views) / nullif(any_value(niche_median), 0) AS lift,
    row_number() OVER (PARTITION BY niche ORDER BY median(views) DESC, publish_weekday, publish_hour)::INT AS place
FROM (
    SELECT *, isodow(published_at)::INT AS publish_weekday, hour(published_at)::INT AS publish_hour,
        median(views) OVER (PARTITION BY niche) AS niche_median
    FROM valid_videos
    WHERE niche IS NOT NULL
)
GROUP BY niche, publish_weekday, publish_hour
