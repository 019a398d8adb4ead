SELECT searches.poll_id, niche, polled_at, len(hits)::INT AS hit_entries, fetched_at IS NOT NULL AS answered, fetched_at,
    CASE WHEN answered THEN coalesce(len(videos), 0)::INT END AS video_entries
FROM searches
LEFT JOIN answers ON answers.poll_id = searches.poll_id AND answers.error_text IS NULL
    AND fetched_at BETWEEN polled_at AND polled_at + INTERVAL 60 SECONDS
WHERE searches.error_text IS NULL AND len(hits) > 0
