WITH raw_rows AS (FROM movies_metadata)
SELECT id, budget, revenue, popularity FROM {{typed_rows}}
