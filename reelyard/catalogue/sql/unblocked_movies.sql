SELECT id, imdb_id, title FROM movies_metadata WHERE id NOT IN (82663, 162372, 215848)
