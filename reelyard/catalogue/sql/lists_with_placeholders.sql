WITH raw_rows AS (FROM movies_metadata)
SELECT id, genres, production_companies, production_countries FROM {{typed_rows}}
