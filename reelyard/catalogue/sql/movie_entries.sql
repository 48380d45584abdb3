-- Every entry of the four lists of each cleaned movie, with a number that tells the movies apart.
WITH texts AS (
    SELECT movie, id_ori, budget, revenue, release_date,
        unnest(['genre', 'company', 'country', 'language']) AS kind,
        unnest(['id', 'id', 'iso_3166_1', 'iso_639_1']) AS code_key,
        unnest([genres, production_companies, production_countries, spoken_languages]) AS text
    FROM (SELECT *, row_number() OVER () AS movie FROM {{typed_movies}})
)
SELECT *, entry ->> code_key AS entity_code, entry ->> 'name' AS name FROM texts JOIN {{list_entries}} USING (text)
