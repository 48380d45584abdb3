SELECT measure, regr_count(rating, x)::BIGINT AS pair_count, nullif(corr(rating, x), 'NaN') AS corr
FROM {{measure_names}}
LEFT JOIN {{movie_measures}} USING (measure)
LEFT JOIN {{linked_ratings}} USING (id_ori)
GROUP BY measure
