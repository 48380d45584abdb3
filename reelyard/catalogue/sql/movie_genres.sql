-- The different named genres of each cleaned id.
SELECT DISTINCT id_ori, name AS genre FROM {{movie_entries}} WHERE kind = 'genre' AND name IS NOT NULL
