SELECT * FROM {{screened_movies}}
QUALIFY row_number() OVER (
    PARTITION BY imdb_id, title, release_date, overview
    ORDER BY id, adult, belongs_to_collection, budget, genres, homepage, original_language, original_title,
        popularity, poster_path, production_companies, production_countries, revenue, runtime,
        spoken_languages, status, tagline, video, vote_average, vote_count
) = 1
