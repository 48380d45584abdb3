-- Each user's latest, then highest, usable rating of each movie.
SELECT userid, movieid, rating, "timestamp", count(*) OVER (PARTITION BY userid, movieid) AS vote_count
FROM {{usable_ratings}}
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY "timestamp" DESC, rating DESC) = 1
