SELECT *, trend_place - alt_place AS place_shift
FROM (
    SELECT video_id, trend_score, alt_score,
        row_number() OVER (ORDER BY round(trend_score, 9) DESC, video_id) AS trend_place,
        row_number() OVER (ORDER BY round(alt_score, 9) DESC, video_id) AS alt_place
    FROM (SELECT *, 0.6 * view_velocity + 0.4 * engagement_rate AS alt_score FROM valid_videos)
    WHERE trend_score IS NOT NULL
)
