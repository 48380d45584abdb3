WITH sampled AS (WITH ratings AS (FROM ratings_sample) FROM {{current_ratings}})
SELECT userid,
    count(*) FILTER (s.rating = f.rating) AS same_count,
    count(*) FILTER (s.rating <> f.rating) AS changed_count,
    count(*) FILTER (f.rating IS NULL) AS sample_only_count,
    count(*) FILTER (s.rating IS NULL) AS full_only_count
FROM sampled s FULL JOIN {{current_ratings}} f USING (userid, movieid)
GROUP BY ALL
HAVING count(s.rating) > 0
