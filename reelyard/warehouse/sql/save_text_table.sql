SELECT * FROM movies_metadata
