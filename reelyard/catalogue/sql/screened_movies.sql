-- The raw rows with an id that is not blocked and with all three lists.
SELECT * FROM movies_metadata
WHERE id NOT IN (82663, 162372, 215848)
    AND genres IS NOT NULL AND production_companies IS NOT NULL AND production_countries IS NOT NULL
