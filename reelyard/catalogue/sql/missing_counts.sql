WITH counts AS (
    SELECT 'movies_metadata' AS table_name, count(*) - count(nullif(lower(trim(COLUMNS(*)::VARCHAR, ' ')), 'nan'))
    FROM (SELECT * EXCLUDE (adult, video) FROM {{screened_movies}})
    UNION ALL BY NAME
    SELECT 'ratings' AS table_name, count(*) - count(nullif(lower(COLUMNS(*)::VARCHAR), 'nan')) FROM ratings
    UNION ALL BY NAME
    SELECT 'credits' AS table_name, count(*) - count(nullif(lower(trim(COLUMNS(*)::VARCHAR, ' ')), 'nan')) FROM credits
    UNION ALL BY NAME
    SELECT 'movie_keywords' AS table_name, count(*) - count(nullif(lower(trim(COLUMNS(*)::VARCHAR, ' ')), 'nan'))
    FROM movie_keywords
    UNION ALL BY NAME
    SELECT 'links' AS table_name, count(*) - count(COLUMNS(*)) FROM links
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE missing_count
