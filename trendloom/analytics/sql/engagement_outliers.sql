WITH centred AS (
    SELECT video_id, niche, engagement_rate, median(engagement_rate) OVER (PARTITION BY niche) AS niche_median
    FROM valid_videos
    WHERE niche IS NOT NULL AND views >= 100
)
SELECT *, (engagement_rate - niche_median) / nullif(spread, 0) AS deviation
FROM (SELECT *, median(abs(engagement_rate - niche_median)) OVER (PARTITION BY niche) AS spread FROM centred)
WHERE abs(deviation) > 6
