SELECT hashtag, count(*) AS videos, count(DISTINCT channel) AS channels, avg(views) AS avg_views,
    avg(engagement_rate) AS avg_engagement
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(title), '#[\pL0-9_]+'))) AS hashtag FROM valid_videos)
GROUP BY hashtag
