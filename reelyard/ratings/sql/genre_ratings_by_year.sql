SELECT genre, coalesce(year(rated_on), 0)::INTEGER AS rating_year, count(*) AS rating_count,
    avg(rating) AS mean_rating, count(DISTINCT id_ori) AS movie_count
FROM {{linked_ratings}} JOIN {{movie_genres}} USING (id_ori)
GROUP BY ALL
