SELECT keyword_a, keyword_b, videos, avg_views, videos * (SELECT count(*) FROM valid_videos) / (videos_a * videos_b) AS lift
FROM word_pairs
WHERE videos >= 3
