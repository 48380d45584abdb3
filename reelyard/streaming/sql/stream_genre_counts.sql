WITH movies_metadata AS {{newest_updates}},
raw_rows AS {{screened_movies}},
texts AS (SELECT genres AS text FROM {{typed_rows}})
SELECT entry ->> 'name' AS genre, count(*) AS movie_count FROM texts JOIN {{list_entries}} USING (text) GROUP BY ALL
