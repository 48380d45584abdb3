WITH per_id AS (
    SELECT side, id, count(*) AS n
    FROM (SELECT unnest(['user', 'movie']) AS side, unnest([userid, movieid]) AS id FROM {{usable_ratings}})
    GROUP BY ALL
)
SELECT side, pow(2, floor(log2(n)))::BIGINT AS lo, count(*) AS id_count, sum(n)::BIGINT AS rating_count,
    sum(n) / sum(sum(n)) OVER (PARTITION BY side) AS rating_share
FROM per_id
GROUP BY side, lo
