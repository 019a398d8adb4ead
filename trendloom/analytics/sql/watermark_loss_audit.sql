WITH timed AS (
    SELECT video_id, time_bucket(INTERVAL 10 MINUTES, received_at) AS batch,
        unnest(['published_at', 'ingestion_time']) AS time_column, unnest([published_at, ingestion_time]) AS event_time
    FROM usable_snapshots
),
marks AS (
    SELECT time_column, batch,
        max(max(event_time)) OVER (PARTITION BY time_column ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed
    GROUP BY time_column, batch
),
videos AS (
    SELECT time_column, delay_hours, video_id, count(*) AS used, count(*) FILTER (event_time <= newest - to_hours(delay_hours)) AS late
    FROM (SELECT *, unnest([1, 6, 24]) AS delay_hours FROM timed JOIN marks USING (time_column, batch))
    GROUP BY time_column, delay_hours, video_id
)
SELECT time_column, delay_hours, sum(used)::BIGINT AS used_rows, sum(late)::BIGINT AS late_rows, count(*) AS videos,
    count(*) FILTER (late = used) AS lost_videos
FROM videos
GROUP BY time_column, delay_hours
