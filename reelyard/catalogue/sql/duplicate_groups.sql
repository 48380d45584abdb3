SELECT imdb_id, title, release_date, overview, count(*) AS row_count
FROM {{screened_movies}}
GROUP BY ALL
HAVING count(*) > 1
