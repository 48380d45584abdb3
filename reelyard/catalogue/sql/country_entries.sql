WITH texts AS (SELECT id, production_countries AS text FROM movies_metadata)
SELECT id, position, entry ->> 'iso_3166_1' AS iso_3166_1, entry ->> 'name' AS name
FROM texts JOIN {{list_entries}} USING (text)
