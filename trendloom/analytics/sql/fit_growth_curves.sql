SELECT video_id, count(*) AS points, regr_slope(ln(views), ln(age)) AS growth_exponent,
    regr_intercept(ln(views), ln(age)) AS log_scale, pow(corr(ln(views), ln(age)), 2) AS r_squared
FROM (SELECT *, epoch(ingestion_time - published_at) / 3600 AS age FROM counted_readings)
WHERE views > 0 AND age > 0
GROUP BY video_id
HAVING points >= 5 AND count(DISTINCT age) > 1 AND count(DISTINCT views) > 1
