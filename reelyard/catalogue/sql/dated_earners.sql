SELECT id, title, release_date, revenue FROM movies_metadata WHERE revenue > 0 AND release_date <> ''
