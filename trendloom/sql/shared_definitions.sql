-- Terms that the definitions of the named jobs share. DuckDB dialect; times are UTC and carry no zone.
WITH
snapshot_times AS (
    SELECT text, try_cast(regexp_replace(text, '^(.{19}[.0-9]*)$', '\1Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS instant
    FROM (SELECT DISTINCT unnest([published_at, ingestion_time]) AS text FROM video_snapshots)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
),
snapshots AS (
    SELECT snapshot_id, video_id, trim(lower(title), ' ') AS title, trim(channel, ' ') AS channel,
        upload.instant AS published_at, views, likes, niche, sighting.instant AS ingestion_time,
        received_at AT TIME ZONE 'UTC' AS received_at
    FROM video_snapshots
    LEFT JOIN snapshot_times upload ON upload.text = published_at
    LEFT JOIN snapshot_times sighting ON sighting.text = ingestion_time
),
usable_snapshots AS (SELECT * FROM snapshots WHERE video_id IS NOT NULL AND views >= 0 AND likes >= 0),
readings AS (SELECT * FROM usable_snapshots WHERE ingestion_time IS NOT NULL),
counted_readings AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY video_id, ingestion_time ORDER BY snapshot_id DESC) = 1
),
latest_readings AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time DESC, snapshot_id DESC) = 1
),
first_seen AS (
    SELECT * FROM usable_snapshots
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time NULLS LAST, snapshot_id) = 1
),
silver AS (
    SELECT * REPLACE (
        published_at AT TIME ZONE 'UTC' AS published_at,
        ingestion_time AT TIME ZONE 'UTC' AS ingestion_time,
        processed_time AT TIME ZONE 'UTC' AS processed_time
    )
    FROM stored_videos
),
valid_videos AS (
    SELECT *,
        likes / nullif(views, 0) AS engagement_rate,
        epoch(TIMESTAMP '2024-01-31' - date_trunc('second', published_at)) / 3600 AS hours_since_publish,
        views / nullif(hours_since_publish, 0) AS view_velocity,
        ln(views + 1e0) AS log_views,
        CASE
            WHEN hours_since_publish <= 1 THEN 'last_1h'
            WHEN hours_since_publish <= 6 THEN 'last_6h'
            WHEN hours_since_publish <= 24 THEN 'last_24h'
            ELSE 'older'
        END AS time_bucket,
        0.5 * view_velocity + 0.3 * engagement_rate + 0.2 * log_views AS trend_score
    FROM silver
    WHERE title IS NOT NULL AND published_at IS NOT NULL AND views >= 0 AND likes >= 0
),
video_words AS (
    SELECT *, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(title), '\pL{2,}')) AS keyword FROM valid_videos)
    WHERE keyword NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
word_videos AS (SELECT keyword, count(*) AS videos FROM video_words GROUP BY keyword),
word_pairs AS (
    SELECT pairs.*, a.videos AS videos_a, b.videos AS videos_b
    FROM (
        SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS videos, avg(a.views) AS avg_views
        FROM video_words a JOIN video_words b ON a.video_id = b.video_id AND a.keyword < b.keyword
        GROUP BY ALL
    ) pairs
    JOIN word_videos a ON a.keyword = keyword_a
    JOIN word_videos b ON b.keyword = keyword_b
),
rare_keywords AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY round(score, 9) DESC, keyword)::INT AS place
    FROM (
        SELECT video_words.*, occurrences * ln((1 + (SELECT count(*) FROM valid_videos)) / (1 + videos)) AS score
        FROM video_words JOIN word_videos USING (keyword)
    )
    QUALIFY place <= 3
),
vocabulary AS (
    SELECT word AS keyword, embedding::DOUBLE[] AS embedding
    FROM word_vectors
    WHERE word NOT IN (SELECT word FROM stop_words)
        AND len(embedding) = 32
        AND len([x FOR x IN embedding IF isfinite(x)]) = 32
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
title_vectors AS (
    SELECT video_id, list(mean ORDER BY axis) AS vector
    FROM (
        SELECT video_id, axis, avg(embedding[axis]) AS mean
        FROM (SELECT video_id, embedding, unnest(range(1, 33)) AS axis FROM video_words JOIN vocabulary USING (keyword))
        GROUP BY ALL
    )
    GROUP BY video_id
    HAVING bool_or(mean != 0)
),
meaningful_keywords AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY round(similarity, 9) DESC, keyword)::INT AS place
    FROM (
        SELECT video_words.*, list_cosine_similarity(embedding, vector) AS similarity
        FROM video_words JOIN vocabulary USING (keyword) JOIN title_vectors USING (video_id)
    )
    QUALIFY place <= 3
),
messages AS (
    SELECT * EXCLUDE (payload) REPLACE (received_at AT TIME ZONE 'UTC' AS received_at),
        CASE WHEN encode(payload) = msg_value AND json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM (SELECT *, decode(msg_value, 'replace') AS payload FROM topic_messages)
),
message_events AS (
    SELECT *,
        body ->> 'video_id' AS video_id,
        body ->> 'title' AS title,
        body ->> 'channel' AS channel,
        body ->> 'published_at' AS published_at,
        CASE WHEN json_type(body, 'views') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> 'views' AS BIGINT) END AS views,
        CASE WHEN json_type(body, 'likes') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> 'likes' AS BIGINT) END AS likes,
        body ->> 'niche' AS niche,
        body ->> 'ingestion_time' AS ingestion_time
    FROM messages
),
message_times AS (
    SELECT text, try_cast(regexp_replace(text, '^(.{19}[.0-9]*)$', '\1Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS instant
    FROM (SELECT DISTINCT unnest([published_at, ingestion_time]) AS text FROM message_events)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
),
usable_messages AS (
    SELECT message_events.* REPLACE (upload.instant AS published_at, sighting.instant AS ingestion_time)
    FROM message_events
    LEFT JOIN message_times upload ON upload.text = published_at
    LEFT JOIN message_times sighting ON sighting.text = ingestion_time
    WHERE video_id IS NOT NULL AND views >= 0 AND likes >= 0
),
searches AS (SELECT DISTINCT * REPLACE (polled_at AT TIME ZONE 'UTC' AS polled_at) FROM search_responses),
answers AS (SELECT DISTINCT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM stats_responses),
search_hits AS (
    SELECT poll_id, run_id, niche, polled_at, list_position, hit.id.video_id AS video_id
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1)::INT AS list_position FROM searches WHERE error_text IS NULL)
    WHERE hit.id.video_id IS NOT NULL
),
answer_entries AS (
    SELECT poll_id, list_position,
        entry.id AS video_id,
        entry.snippet.title AS title,
        entry.snippet.channel_title AS channel,
        entry.snippet.published_at AS published_at,
        try_cast(regexp_extract(coalesce(entry.stats.view_count, '0'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS views,
        try_cast(regexp_extract(coalesce(entry.stats.like_count, '0'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS likes,
        entry.stats.like_count IS NULL AS likes_hidden,
        strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS ingestion_time,
        fetched_at
    FROM (SELECT *, unnest(videos) AS entry, generate_subscripts(videos, 1)::INT AS list_position FROM answers WHERE error_text IS NULL)
)
