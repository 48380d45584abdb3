SELECT date_trunc('week', rated_on)::DATE AS week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, movieid))::INTEGER AS rank,
    movieid, count(*) AS rating_count, avg(rating) AS mean_rating
FROM {{usable_ratings}}
WHERE rated_on IS NOT NULL
GROUP BY week_start, movieid
QUALIFY rank <= 10
