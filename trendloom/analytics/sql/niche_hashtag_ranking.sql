SELECT niche, row_number() OVER (PARTITION BY niche ORDER BY avg(views) DESC, keyword)::INT AS place,
    '#' || keyword AS hashtag, count(*) AS videos, avg(views) AS avg_views, avg(engagement_rate) AS avg_engagement
FROM (SELECT * EXCLUDE (place) FROM rare_keywords)
WHERE niche IS NOT NULL
GROUP BY niche, keyword
HAVING count(*) >= 2
QUALIFY place <= 10
