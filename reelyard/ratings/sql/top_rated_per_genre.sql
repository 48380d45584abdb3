WITH rated AS (
    SELECT id_ori, count(*) AS rating_count, sum(rating) / count(*) AS mean_rating FROM {{linked_ratings}}
    GROUP BY id_ori
    HAVING count(*) >= 20
)
SELECT genre,
    (row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, rating_count DESC, id_ori))::INTEGER AS rank,
    id_ori, rating_count, mean_rating
FROM rated JOIN {{movie_genres}} USING (id_ori)
QUALIFY rank <= 10
