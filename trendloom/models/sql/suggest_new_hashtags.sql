WITH titles AS (
    SELECT video_id, vector::DOUBLE[32] AS vector, used
    FROM title_vectors JOIN (SELECT video_id, list(keyword) AS used FROM video_words GROUP BY video_id) USING (video_id)
),
best AS (
    SELECT video_id, min_by({keyword: keyword, similarity: similarity}, (-round(similarity, 9), keyword), 3) AS picks
    FROM (
        SELECT video_id, keyword, array_cosine_similarity(vector, embedding) AS similarity
        FROM titles JOIN (SELECT keyword, embedding::DOUBLE[32] AS embedding FROM vocabulary) ON NOT list_contains(used, keyword)
    )
    GROUP BY video_id
)
SELECT video_id, place, '#' || picks[place].keyword AS hashtag, picks[place].similarity AS similarity
FROM (SELECT *, generate_subscripts(picks, 1)::INT AS place FROM best)
