SELECT coalesce(polled_at, fetched_at)::DATE AS poll_date,
    CASE
        WHEN searches.poll_id IS NULL THEN 'search_missing'
        WHEN searches.error_text IS NOT NULL THEN 'search_error'
        WHEN coalesce(len(hits), 0) = 0 THEN 'search_empty'
        WHEN answers.poll_id IS NULL THEN 'stats_missing'
        WHEN answers.error_text IS NOT NULL THEN 'stats_error'
        WHEN coalesce(len(videos), 0) = 0 THEN 'stats_empty'
        ELSE 'ok'
    END AS outcome,
    count(*) AS polls, coalesce(sum(len(hits)), 0)::BIGINT AS hit_entries, coalesce(sum(len(videos)), 0)::BIGINT AS video_entries
FROM searches FULL JOIN answers ON searches.poll_id = answers.poll_id
GROUP BY ALL
