WITH merged AS {{merged_catalogue}}
SELECT id_ori, imdb_id, title, release_date, overview, budget, revenue, popularity, vote_count, genres_value
FROM (WITH movies_metadata AS (FROM merged) FROM {{clean_movies}})
