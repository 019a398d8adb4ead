WITH days AS (
    SELECT received_at::DATE AS received_date,
        count(*) FILTER (lag >= 0) AS measured,
        count(*) FILTER (lag IS NULL) AS unknown_lags,
        count(*) FILTER (lag < 0) AS negative_lags,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT received_at, date_diff('second', ingestion_time, received_at) AS lag FROM snapshots)
    GROUP BY received_date
)
SELECT * EXCLUDE (lags),
    lags[(50 * measured + 99) // 100] AS p50_seconds,
    lags[(95 * measured + 99) // 100] AS p95_seconds,
    lags[(99 * measured + 99) // 100] AS p99_seconds,
    lags[-1] AS max_seconds
FROM days
