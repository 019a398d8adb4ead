SELECT video_id, place, keyword, score FROM rare_keywords
