SELECT * FROM valid_videos
