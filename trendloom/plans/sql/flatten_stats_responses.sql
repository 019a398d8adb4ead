SELECT * EXCLUDE (fetched_at) FROM answer_entries
