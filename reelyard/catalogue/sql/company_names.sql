WITH texts AS (SELECT id, production_companies AS text FROM movies_metadata)
SELECT id, position - 1 AS entry_index, entry ->> 'name' AS name FROM texts JOIN {{list_entries}} USING (text)
