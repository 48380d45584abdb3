-- The test rows with the training means of everything, of their movie and of their user.
WITH parts AS {{split_ratings_by_hash}},
train AS (FROM parts WHERE split = 'train')
SELECT parts.*, (SELECT avg(rating) FROM train) AS global_mean, movie_mean, user_mean
FROM parts
LEFT JOIN (SELECT movieid, avg(rating) AS movie_mean FROM train GROUP BY movieid) USING (movieid)
LEFT JOIN (SELECT userid, avg(rating) AS user_mean FROM train GROUP BY userid) USING (userid)
WHERE split = 'test'
