WITH translated AS (SELECT tmdbid AS movieid, rating, "timestamp" FROM ratings JOIN links USING (movieid))
FROM (WITH ratings AS (FROM translated) FROM {{all_info_by_equal_ids}})
