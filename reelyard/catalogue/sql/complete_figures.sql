WITH raw_rows AS (FROM movies_metadata)
FROM (SELECT budget, popularity, revenue, runtime, vote_average, vote_count FROM {{typed_rows}})
WHERE NOT isnan(COLUMNS(*)::DOUBLE)
