SELECT *, 0.5 * velocity_standing + 0.3 * engagement_standing + 0.2 * views_standing AS relative_score
FROM (
    SELECT video_id, niche,
        cume_dist() OVER (PARTITION BY niche ORDER BY round(view_velocity, 9)) AS velocity_standing,
        cume_dist() OVER (PARTITION BY niche ORDER BY round(engagement_rate, 9)) AS engagement_standing,
        cume_dist() OVER (PARTITION BY niche ORDER BY views) AS views_standing
    FROM valid_videos
    WHERE niche IS NOT NULL AND views > 0 AND hours_since_publish > 0
)
