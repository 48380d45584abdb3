SELECT name AS genre, count(*) AS movie_count FROM {{movie_entries}}
WHERE kind = 'genre'
GROUP BY ALL
ORDER BY movie_count DESC, genre
