WITH measured AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
        unnest(['views', 'likes', 'title_length']) AS measure, unnest([views, likes, length(title)]) AS amount
    FROM video_snapshots
),
compared AS (
    SELECT received_date + days_on::INT AS received_date, measure,
        if(amount > 0, length(amount::TEXT), sign(amount)) AS magnitude,
        count(*) FILTER (days_on = 0) AS own, count(*) FILTER (days_on > 0) AS earlier
    FROM (SELECT *, unnest(range(8)) AS days_on FROM measured)
    GROUP BY ALL
),
totals AS (
    SELECT received_date, measure, sum(own)::BIGINT AS row_count, sum(earlier)::BIGINT AS prior_rows FROM compared GROUP BY ALL
)
SELECT received_date, measure, row_count, prior_rows, sum(abs(own / row_count - earlier / prior_rows)) / 2 AS shift
FROM compared JOIN totals USING (received_date, measure)
WHERE row_count > 0 AND prior_rows > 0
GROUP BY ALL
