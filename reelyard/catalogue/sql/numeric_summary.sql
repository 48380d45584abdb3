SELECT measure AS column_name, count(x) AS value_count, min(x) AS min_value,
    list(x ORDER BY x)[ceil(0.25 * count(x))::BIGINT] AS p25,
    list(x ORDER BY x)[ceil(0.75 * count(x))::BIGINT] AS p75,
    max(x) AS max_value
FROM {{measure_names}} LEFT JOIN {{movie_measures}} USING (measure)
WHERE measure <> 'profit_loss'
GROUP BY measure
