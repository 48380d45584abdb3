WITH statuses (status, new_user, new_movie) AS (
    VALUES ('scored', false, false), ('new_user', true, false), ('new_movie', false, true), ('new_both', true, true)
)
SELECT status, count(rating) AS row_count, count(DISTINCT userid) AS user_count,
    count(DISTINCT movieid) AS movie_count, avg(rating) AS mean_rating
FROM statuses
LEFT JOIN {{test_rows_with_means}} ON new_user = (user_mean IS NULL) AND new_movie = (movie_mean IS NULL)
GROUP BY status
