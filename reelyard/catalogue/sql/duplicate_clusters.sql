WITH RECURSIVE identifiers AS (
    SELECT id, imdb_id::VARCHAR AS identifier FROM movies_metadata WHERE imdb_id > 0
    UNION
    SELECT id, release_date || ' ' || lower(trim(title, ' '))
    FROM movies_metadata JOIN {{real_dates}} USING (release_date)
    WHERE trim(title, ' ') <> ''
),
edges AS (SELECT a.id, b.id AS other FROM identifiers a JOIN identifiers b USING (identifier) WHERE a.id <> b.id),
reached AS (
    SELECT id, id AS other FROM movies_metadata WHERE id IS NOT NULL
    UNION
    SELECT reached.id, edges.other FROM reached JOIN edges ON edges.id = reached.other
)
SELECT id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size FROM reached GROUP BY id
