WITH polls AS (
    SELECT poll_id, row_number() OVER (PARTITION BY niche ORDER BY polled_at, poll_id) AS poll_no,
        count(*) OVER (PARTITION BY niche) AS last_poll_no
    FROM searches
    WHERE niche IS NOT NULL AND error_text IS NULL AND len(hits) > 0
),
listings AS (
    SELECT niche, video_id, poll_id, polled_at, poll_no, last_poll_no, min(list_position) AS list_position
    FROM search_hits JOIN polls USING (poll_id)
    GROUP BY ALL
)
SELECT niche, video_id, arg_min(poll_id, poll_no) AS first_poll_id, min(polled_at) AS started_at, max(polled_at) AS ended_at,
    count(*) AS polls, min(list_position) AS best_position, bool_or(poll_no = last_poll_no) AS still_listed
FROM (SELECT *, poll_no - row_number() OVER (PARTITION BY niche, video_id ORDER BY poll_no) AS streak FROM listings)
GROUP BY niche, video_id, streak
