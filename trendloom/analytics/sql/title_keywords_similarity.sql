SELECT video_id, place, keyword, similarity FROM meaningful_keywords
