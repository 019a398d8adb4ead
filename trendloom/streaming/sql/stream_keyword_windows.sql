WITH worded AS (
    SELECT video_id, received_at, unnest(regexp_extract_all(title, '\pL{2,}')) AS keyword FROM snapshots WHERE video_id IS NOT NULL
)
SELECT window_start, keyword, count(DISTINCT video_id) AS videos
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM worded)
WHERE keyword NOT IN (SELECT word FROM stop_words)
GROUP BY window_start, keyword
HAVING videos >= 3
