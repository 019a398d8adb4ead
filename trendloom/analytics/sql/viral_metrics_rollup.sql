SELECT CASE grouping(niche, time_bucket) WHEN 0 THEN 'niche_bucket' WHEN 1 THEN 'niche' ELSE 'all' END AS grain,
    niche, time_bucket, count(*) AS videos, sum(views)::BIGINT AS total_views, count(trend_score) AS scored_videos,
    avg(trend_score) AS avg_trend_score, max(trend_score) AS max_trend_score
FROM valid_videos
GROUP BY ROLLUP (niche, time_bucket)
HAVING count(*) > 0
