WITH calendar AS (
    SELECT video_id, unnest(generate_series(min(ingestion_time)::DATE, max(ingestion_time)::DATE, INTERVAL 1 DAY))::DATE AS series_date
    FROM counted_readings
    GROUP BY video_id
),
closings AS (
    SELECT video_id, series_date, count(*) FILTER (ingestion_time::DATE = series_date) AS readings,
        arg_max(views, ingestion_time) AS closing_views
    FROM calendar JOIN counted_readings USING (video_id)
    WHERE ingestion_time::DATE <= series_date
    GROUP BY video_id, series_date
)
SELECT *, closing_views - lag(closing_views) OVER (PARTITION BY video_id ORDER BY series_date) AS view_gain FROM closings
