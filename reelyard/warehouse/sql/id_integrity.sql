WITH ids AS (
    SELECT 'ratings.movieid' AS source, movieid AS id FROM ratings
    UNION ALL SELECT 'links.movieid', movieid FROM links
    UNION ALL SELECT 'links.tmdbid', tmdbid FROM links
    UNION ALL SELECT 'movies_metadata.id', id FROM movies_metadata
    UNION ALL SELECT 'credits.id', id FROM credits
    UNION ALL SELECT 'movie_keywords.id', id FROM movie_keywords
),
foreign_keys (child, parent) AS (
    VALUES ('ratings.movieid', 'links.movieid'), ('ratings.movieid', 'movies_metadata.id'),
        ('links.tmdbid', 'movies_metadata.id'), ('credits.id', 'movies_metadata.id'),
        ('movie_keywords.id', 'movies_metadata.id'), ('movies_metadata.id', 'credits.id')
)
SELECT child, parent, count(c.source) AS child_rows, count(c.source) - count(c.id) AS null_rows,
    count(c.id) FILTER (p.id IS NULL) AS orphan_rows,
    count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_ids,
    count(*) FILTER (p.n > 1) AS ambiguous_rows
FROM foreign_keys
LEFT JOIN ids c ON c.source = child
LEFT JOIN (SELECT source, id, count(*) AS n FROM ids GROUP BY ALL) p ON p.source = parent AND p.id = c.id
GROUP BY ALL
