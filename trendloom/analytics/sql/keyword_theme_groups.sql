WITH RECURSIVE links AS (
    SELECT unnest([keyword_a, keyword_b]) AS keyword, unnest([keyword_b, keyword_a]) AS other
    FROM word_pairs
    WHERE videos >= 3 AND 20 * videos >= videos_a + videos_b - videos
),
reachable AS (
    SELECT keyword, other FROM links
    UNION
    SELECT reachable.keyword, links.other FROM reachable JOIN links ON links.keyword = reachable.other
)
SELECT keyword, min(other) AS theme, count(*) AS theme_words, videos
FROM reachable JOIN word_videos USING (keyword)
GROUP BY keyword, videos
