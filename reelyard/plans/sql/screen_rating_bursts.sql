WITH votes AS (
    SELECT *, count(DISTINCT movieid) OVER (PARTITION BY userid) = 1 AS single FROM {{usable_ratings}}
),
days AS (
    SELECT movieid, rated_on AS rating_day, count(*) AS rating_count,
        count(*) FILTER (single) AS suspect_count, count(DISTINCT userid) FILTER (single) AS suspect_users,
        avg(rating) AS mean_rating, avg(rating) FILTER (NOT single) AS kept_mean
    FROM votes
    WHERE rated_on IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(b.rating_count), 0)::BIGINT FROM days b
        WHERE b.movieid = a.movieid AND a.rating_day - b.rating_day BETWEEN 1 AND 28
    ) AS prior_count
    FROM days a
    WHERE rating_count >= 5
)
SELECT movieid, rating_day, rating_count, prior_count, suspect_count, suspect_users, mean_rating, kept_mean
FROM compared
WHERE 28 * rating_count > 5 * prior_count
