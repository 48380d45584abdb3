-- Odd steps hold movie biases and even steps user biases, each computed from the step before.
WITH RECURSIVE residuals AS (
    SELECT unnest(['movie', 'user']) AS side, unnest([movieid, userid]) AS id, unnest([userid, movieid]) AS other,
        rating - global_mean AS residual, global_mean
    FROM (SELECT *, avg(rating) OVER () AS global_mean FROM {{usable_ratings}})
),
steps AS (
    SELECT DISTINCT 0 AS step, side, id, 0::BIGINT AS rating_count, 0::DOUBLE AS bias, global_mean
    FROM residuals
    WHERE side = 'user'
    UNION ALL
    SELECT s.step + 1, r.side, r.id, count(*), sum(r.residual - s.bias) / (count(*) + 10), r.global_mean
    FROM steps s JOIN residuals r ON r.other = s.id AND r.side <> s.side
    WHERE s.step < 20
    GROUP BY s.step, r.side, r.id, r.global_mean
)
SELECT * EXCLUDE (step) FROM steps WHERE step >= 19
