SELECT video_id, title, channel, published_at, views, likes FROM silver SEMI JOIN search_hits USING (video_id)
