SELECT keyword, count(*) AS videos, sum(occurrences)::BIGINT AS occurrences, count(DISTINCT channel) AS channels,
    count(*) / (SELECT count(*) FROM valid_videos) AS video_share
FROM video_words
GROUP BY keyword
