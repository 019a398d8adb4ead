WITH days AS (
    SELECT video_id, ingestion_time::DATE AS day, last(views ORDER BY ingestion_time, snapshot_id) AS views FROM readings GROUP BY ALL
),
gains AS (
    SELECT today.day AS chart_date, today.video_id,
        today.views - yesterday.views AS view_gain, yesterday.views - day_before.views AS previous_gain
    FROM days today
    JOIN days yesterday ON yesterday.video_id = today.video_id AND yesterday.day = today.day - 1
    JOIN days day_before ON day_before.video_id = today.video_id AND day_before.day = today.day - 2
)
SELECT chart_date, row_number() OVER (PARTITION BY chart_date ORDER BY view_gain - previous_gain DESC, video_id)::INT AS place,
    video_id, view_gain, previous_gain, view_gain - previous_gain AS acceleration
FROM gains
WHERE previous_gain >= 0 AND view_gain > previous_gain
QUALIFY place <= 20
