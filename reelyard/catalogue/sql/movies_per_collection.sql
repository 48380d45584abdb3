SELECT name, count(*) AS movie_count FROM {{clean_movies}}
WHERE name IS NOT NULL
GROUP BY ALL
ORDER BY movie_count DESC, name
