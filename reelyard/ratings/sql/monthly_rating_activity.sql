WITH dated AS (
    SELECT *, strftime(rated_on, '%Y-%m') AS rating_month,
        rated_on = min(rated_on) OVER (PARTITION BY userid) AS first_of_user,
        rated_on = min(rated_on) OVER (PARTITION BY movieid) AS first_of_movie
    FROM {{usable_ratings}}
    WHERE rated_on IS NOT NULL
)
SELECT rating_month, count(*) AS rating_count, avg(rating) AS mean_rating,
    count(DISTINCT userid) AS user_count, count(DISTINCT movieid) AS movie_count,
    count(DISTINCT userid) FILTER (first_of_user) AS new_users,
    count(DISTINCT movieid) FILTER (first_of_movie) AS new_movies
FROM dated
GROUP BY rating_month
