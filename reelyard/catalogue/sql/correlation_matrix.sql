WITH facts AS (FROM {{movie_measures}} QUALIFY count(x) OVER (PARTITION BY movie) = 7),
pairs AS (SELECT a.measure AS col_a, b.measure AS col_b, a.x, b.x AS y FROM facts a JOIN facts b USING (movie)),
cells AS (
    SELECT measure AS col_a, unnest((SELECT list(measure) FROM {{measure_names}})) AS col_b FROM {{measure_names}}
)
SELECT col_a, col_b, nullif(corr(x, y), 'NaN') AS corr, count(x) AS movie_count
FROM cells LEFT JOIN pairs USING (col_a, col_b)
GROUP BY ALL
