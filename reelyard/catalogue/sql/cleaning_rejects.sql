SELECT *,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN id IN (82663, 162372, 215848) THEN 'blocked_id'
        ELSE 'missing_list'
    END AS reason
FROM (
    SELECT id, imdb_id, title, popularity FROM movies_metadata
    EXCEPT ALL SELECT id, imdb_id, title, popularity FROM {{screened_movies}}
)
UNION ALL
SELECT *, 'duplicate'
FROM (
    SELECT id, imdb_id, title, popularity FROM {{screened_movies}}
    EXCEPT ALL SELECT id, imdb_id, title, popularity FROM {{surviving_rows}}
)
