SELECT file_name, count(*) AS row_count, count(*) FILTER (usable) AS usable_rows,
    coalesce(sum(rating) FILTER (usable), 0) AS rating_sum, max("timestamp") AS last_timestamp
FROM (SELECT *, userid IS NOT NULL AND movieid IS NOT NULL AND isfinite(rating) AS usable FROM {{delivered_ratings}})
GROUP BY file_name
