-- The ratings with a user, a movie and a finite value, and their UTC day if it lies in 1970 to 9999.
SELECT *,
    DATE '1970-01-01' + if("timestamp" BETWEEN 0 AND 253402300799, "timestamp" // 86400, NULL)::INTEGER AS rated_on
FROM ratings
WHERE userid IS NOT NULL AND movieid IS NOT NULL AND isfinite(rating)
