-- The declared columns of each dataset: those of its raw table, with three more of them typed.
WITH described AS (
    SELECT 'ratings' AS dataset, row_number() OVER () AS position, * FROM (DESCRIBE ratings)
    UNION ALL SELECT 'metadata', row_number() OVER (), * FROM (DESCRIBE movies_metadata)
    UNION ALL SELECT 'credits', row_number() OVER (), * FROM (DESCRIBE credits)
    UNION ALL SELECT 'keywords', row_number() OVER (), * FROM (DESCRIBE movie_keywords)
    UNION ALL SELECT 'links', row_number() OVER (), * FROM (DESCRIBE links)
)
SELECT dataset, position, column_name,
    CASE
        WHEN column_type = 'BIGINT' OR column_name = 'budget' THEN 'integer'
        WHEN column_type = 'INTEGER' THEN 'small integer'
        WHEN column_type = 'FLOAT' OR column_name = 'popularity' THEN 'float'
        WHEN column_type = 'BOOLEAN' THEN 'boolean'
        WHEN column_name = 'release_date' THEN 'date'
        ELSE 'string'
    END AS declared_type
FROM described
