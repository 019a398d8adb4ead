"""The main pipeline, from poll responses through the topic, bronze, silver and validation to gold."""
