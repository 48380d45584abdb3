WITH overall AS (SELECT userid, count(*) AS n, avg(rating) AS user_mean FROM {{usable_ratings}} GROUP BY userid)
SELECT userid, genre, count(*) AS rating_count, avg(rating) AS mean_rating, user_mean, count(*) / n AS rating_share
FROM {{linked_ratings}} JOIN {{movie_genres}} USING (id_ori) JOIN overall USING (userid)
GROUP BY userid, genre, user_mean, n
