WITH texts AS (SELECT id, production_companies AS text FROM movies_metadata)
SELECT id, names AS companies FROM texts LEFT JOIN {{readable_lists}} USING (text)
