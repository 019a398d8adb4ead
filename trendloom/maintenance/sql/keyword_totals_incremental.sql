SELECT keyword, count(*) AS videos, sum(views)::BIGINT AS total_views, avg(views) AS avg_views
FROM (SELECT views, unnest(list_distinct(regexp_extract_all(title, '\pL{2,}'))) AS keyword FROM latest_readings)
WHERE keyword NOT IN (SELECT word FROM stop_words)
GROUP BY keyword
