-- The lowest cleaned title of each movie number that has one.
SELECT movieid, min(title) AS title FROM links JOIN {{typed_movies}} ON id_ori = tmdbid
WHERE title IS NOT NULL
GROUP BY movieid
