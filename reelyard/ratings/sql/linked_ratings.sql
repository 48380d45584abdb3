-- The usable ratings with the catalogue id of their movie.
SELECT r.*, tmdbid AS id_ori FROM {{usable_ratings}} r JOIN links USING (movieid)
