SELECT title_pattern,
    count(*) FILTER (has) AS videos_with, count(*) FILTER (NOT has) AS videos_without,
    median(views) FILTER (has) AS median_views_with, median(views) FILTER (NOT has) AS median_views_without,
    avg(engagement_rate) FILTER (has) AS avg_engagement_with, avg(engagement_rate) FILTER (NOT has) AS avg_engagement_without
FROM (
    SELECT *,
        unnest(['question', 'exclamation', 'number', 'bracket', 'hashtag', 'long']) AS title_pattern,
        regexp_matches(title, unnest(['\?', '!', '[0-9]', '[(\[]', '#', '(?s).{61}'])) AS has
    FROM valid_videos
)
GROUP BY title_pattern
