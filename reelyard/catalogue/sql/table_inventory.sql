SELECT 'Credits.csv' AS file_name, count(*) AS row_count, 3 AS column_count FROM credits
UNION ALL SELECT 'Keywords.csv', count(*), 2 FROM movie_keywords
UNION ALL SELECT 'links.csv', count(*), 3 FROM links
UNION ALL SELECT 'Movies_metadata.csv', count(*), 24 FROM movies_metadata
UNION ALL SELECT 'Ratings.csv', count(*), 4 FROM ratings
