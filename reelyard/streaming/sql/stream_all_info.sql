SELECT id, count(*) AS row_count, count(*) FILTER (isfinite(rating)) AS rated_rows,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating, max("timestamp") AS last_timestamp,
    sum(length(concat(casts, crew)))::BIGINT AS credit_chars
FROM {{all_info_by_equal_ids}}
GROUP BY id
