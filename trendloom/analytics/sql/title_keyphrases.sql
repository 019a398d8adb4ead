WITH pieces AS (SELECT *, regexp_extract_all(lower(title), '\pL+|\PL+') AS runs FROM valid_videos),
phrases AS (
    SELECT DISTINCT video_id, views, engagement_rate, runs[i] || ' ' || runs[i + 2] AS phrase
    FROM (SELECT *, generate_subscripts(runs, 1) AS i FROM pieces)
    WHERE regexp_full_match(runs[i], '\pL{2,}') AND regexp_full_match(runs[i + 1], ' +') AND length(runs[i + 2]) >= 2
        AND runs[i] NOT IN (SELECT word FROM stop_words) AND runs[i + 2] NOT IN (SELECT word FROM stop_words)
)
SELECT phrase, count(*) AS videos, avg(views) AS avg_views, avg(engagement_rate) AS avg_engagement
FROM phrases
GROUP BY phrase
HAVING videos >= 3
