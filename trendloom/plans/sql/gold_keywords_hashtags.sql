SELECT keyword, avg(views) AS avg_views, avg(engagement_rate) AS avg_engagement, '#' || keyword AS hashtag
FROM meaningful_keywords
GROUP BY keyword
