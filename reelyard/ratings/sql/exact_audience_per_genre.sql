-- The true figures that the audience sketches estimate.
SELECT genre, coalesce(year(rated_on), 0)::INTEGER AS rating_year, count(*) AS rating_count,
    count(DISTINCT userid) AS user_count
FROM {{linked_ratings}} JOIN {{movie_genres}} USING (id_ori)
WHERE rated_on IS NOT NULL
GROUP BY GROUPING SETS ((genre, year(rated_on)), (genre))
