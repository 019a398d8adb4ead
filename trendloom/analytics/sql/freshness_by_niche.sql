WITH lags AS (
    SELECT niche, unnest(['discovery', 'processing']) AS stage,
        unnest([date_diff('second', published_at, ingestion_time), date_diff('second', ingestion_time, processed_time)]) AS wait
    FROM silver
)
SELECT * EXCLUDE (waits), waits[ceil(50 * measured / 100)::INT] AS p50_seconds,
    waits[ceil(95 * measured / 100)::INT] AS p95_seconds, waits[measured] AS max_seconds
FROM (
    SELECT niche, stage, count(*) FILTER (wait >= 0) AS measured, count(*) FILTER (wait IS NULL) AS unknown_lags,
        count(*) FILTER (wait < 0) AS negative_lags, list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM lags
    GROUP BY niche, stage
)
