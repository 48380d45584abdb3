WITH texts AS (SELECT id, genres AS text FROM movies_metadata)
SELECT id, len(entries)::INTEGER AS entry_count, (entries[1] ->> 'id')::INTEGER AS first_id,
    entries[1] ->> 'name' AS first_name
FROM texts LEFT JOIN {{readable_lists}} USING (text)
