WITH checks AS (
    SELECT DISTINCT video_id, fetched_at, poll_id, list_contains([entry.id FOR entry IN videos], video_id) AS listed
    FROM search_hits JOIN answers USING (poll_id)
    WHERE error_text IS NULL AND len(videos) > 0
),
final_misses AS (
    SELECT * FROM checks QUALIFY NOT bool_or(listed) OVER (PARTITION BY video_id ORDER BY fetched_at DESC, poll_id DESC)
)
SELECT video_id, title, count(*) AS misses, min(fetched_at) AS missing_since
FROM final_misses JOIN silver USING (video_id)
GROUP BY video_id, title
HAVING misses >= 2
