WITH counts AS (
    SELECT niche, keyword, count(*) AS niche_videos, (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS all_videos
    FROM video_words
    WHERE niche IS NOT NULL
    GROUP BY niche, keyword
),
shares AS (
    SELECT niche, count(*) / sum(count(*)) OVER () AS niche_share FROM valid_videos WHERE niche IS NOT NULL GROUP BY niche
)
SELECT niche,
    row_number() OVER (PARTITION BY niche ORDER BY niche_videos / all_videos DESC, niche_videos DESC, keyword)::INT AS place,
    keyword, niche_videos, all_videos, niche_videos / all_videos / niche_share AS lift
FROM counts JOIN shares USING (niche)
WHERE niche_videos >= 3
QUALIFY place <= 10
