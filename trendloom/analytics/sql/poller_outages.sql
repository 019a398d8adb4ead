WITH polls AS (
    SELECT *, count(*) FILTER (error_text IS NULL) OVER (PARTITION BY niche ORDER BY polled_at, poll_id) AS successes
    FROM searches WHERE niche IS NOT NULL AND polled_at <= '2024-01-31'
),
spells AS (SELECT niche, successes, min(polled_at) AS started_at, count(error_text) AS failed_polls FROM polls GROUP BY ALL)
SELECT niche, started_at, ended_at,
    (epoch_us(coalesce(ended_at, TIMESTAMP '2024-01-31')) - epoch_us(started_at)) / 3600e6 AS "hours", failed_polls
FROM (SELECT *, lead(started_at) OVER (PARTITION BY niche ORDER BY successes) AS ended_at FROM spells)
WHERE "hours" > 6
