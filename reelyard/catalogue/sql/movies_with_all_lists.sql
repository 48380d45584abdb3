SELECT id, genres, production_companies, production_countries FROM movies_metadata
WHERE genres IS NOT NULL AND production_companies IS NOT NULL AND production_countries IS NOT NULL
