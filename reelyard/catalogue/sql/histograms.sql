WITH facts AS (
    FROM {{movie_measures}} WHERE measure IN ('runtime', 'revenue', 'vote_average', 'vote_count') AND isfinite(x)
),
extents AS (
    SELECT measure, count(*) AS n, min(x) AS low, max(x) - min(x) AS spread,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM facts
    GROUP BY measure
),
axes AS (
    SELECT *, if(spread = 0, 1, ceil(greatest(
        log2(n) + 1, least(spread * pow(n, 1 / 3) / (2 * nullif(iqr, 0)), 2 * sqrt(n))
    )))::INTEGER AS k
    FROM extents
),
placed AS (
    SELECT measure, least(floor(k * (x - low) / nullif(spread, 0)) + 1, k) AS bin, x
    FROM facts JOIN axes USING (measure)
)
SELECT measure AS column_name, bin::INTEGER AS bin, low + (bin - 1) * spread / k AS lo, low + bin * spread / k AS hi,
    count(x) AS movie_count
FROM (SELECT *, unnest(generate_series(1, k)) AS bin FROM axes) LEFT JOIN placed USING (measure, bin)
GROUP BY ALL
