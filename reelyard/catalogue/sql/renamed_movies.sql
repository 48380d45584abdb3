SELECT * RENAME (id AS id_ori, poster_path AS poster_path_ori) FROM movies_metadata
