SELECT movieid, title, count(*) AS rating_count, count(DISTINCT userid) AS user_count,
    avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
    list(rating::DOUBLE ORDER BY rating)[ceil(0.25 * count(*))::BIGINT] AS p25,
    list(rating::DOUBLE ORDER BY rating)[ceil(0.75 * count(*))::BIGINT] AS p75,
    min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM {{usable_ratings}} LEFT JOIN {{movie_titles}} USING (movieid)
GROUP BY movieid, title
