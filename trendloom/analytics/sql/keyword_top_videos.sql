SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY trend_score DESC, video_id)::INT AS place,
    video_id, channel, views, trend_score
FROM video_words
WHERE trend_score IS NOT NULL
QUALIFY place <= 5
