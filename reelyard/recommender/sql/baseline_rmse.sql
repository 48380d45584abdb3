WITH errors AS (
    SELECT unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor,
        rating - unnest([global_mean, movie_mean, user_mean]) AS error
    FROM {{test_rows_with_means}}
    WHERE movie_mean IS NOT NULL AND user_mean IS NOT NULL
)
SELECT predictor, count(error) AS scored_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor) LEFT JOIN errors USING (predictor)
GROUP BY predictor
