WITH runtimes AS (SELECT runtime::DOUBLE AS x FROM {{typed_movies}} WHERE isfinite(runtime)),
axis AS (SELECT min(x) AS low, max(x) - min(x) AS spread, if(spread = 0, 1, 30) AS k FROM runtimes HAVING count(*) > 0)
SELECT bin::INTEGER AS bin, low + (bin - 1) * spread / k AS lo, low + bin * spread / k AS hi, count(x) AS "count"
FROM (SELECT *, unnest(generate_series(1, k)) AS bin FROM axis)
LEFT JOIN runtimes ON bin = least(floor(k * (x - low) / nullif(spread, 0)) + 1, k)
GROUP BY ALL
