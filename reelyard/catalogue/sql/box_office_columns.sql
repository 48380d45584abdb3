SELECT id AS id_ori, original_title, budget, revenue FROM movies_metadata
