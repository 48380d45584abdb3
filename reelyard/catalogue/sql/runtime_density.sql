WITH runtimes AS (SELECT runtime::DOUBLE AS r FROM {{typed_movies}} WHERE isfinite(runtime)),
extent AS (
    SELECT list(r) AS all_runtimes, min(r) AS low, max(r) AS high, stddev_samp(r) * pow(count(*), -0.2) AS h
    FROM runtimes
),
curve AS (
    SELECT point::INTEGER AS point, low + point * (high - low) / 199 AS x,
        list_avg(list_transform(all_runtimes, lambda r: exp(-pow((x - r) / h, 2) / 2))) / (h * sqrt(2 * pi())) AS y
    FROM (SELECT *, unnest(range(200)) AS point FROM extent WHERE low < high)
)
SELECT point, x, if(y < 1e-15, 0, y) AS density FROM curve
