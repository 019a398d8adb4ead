WITH daily AS (SELECT published_at::DATE AS publish_date, keyword, count(*) AS videos FROM video_words GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(sum(earlier.videos), 0)::BIGINT AS prior_videos
    FROM daily today
    LEFT JOIN daily earlier ON earlier.keyword = today.keyword AND today.publish_date - earlier.publish_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT publish_date, row_number() OVER (PARTITION BY publish_date ORDER BY growth DESC, videos DESC, keyword)::INT AS place,
    keyword, videos, prior_videos, growth
FROM (SELECT *, 7 * videos / (prior_videos + 7) AS growth FROM compared)
WHERE videos >= 2 AND growth > 1
QUALIFY place <= 10
