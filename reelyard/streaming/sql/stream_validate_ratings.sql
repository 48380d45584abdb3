SELECT DISTINCT userid, movieid, rating, "timestamp" FROM {{usable_ratings}}
WHERE "timestamp" IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
