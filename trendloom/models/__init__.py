"""Jobs that fit models: forecasts, classifiers, topics, embeddings and recommendations."""
