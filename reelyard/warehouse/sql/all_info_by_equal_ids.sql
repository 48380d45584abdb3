SELECT adult, try_cast(if(regexp_full_match(budget, '[+-]?[0-9]+'), budget, NULL) AS BIGINT) AS budget,
    genres, m.id, imdb_id, original_language,
    CASE WHEN regexp_full_match(popularity, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *|NaN')
        THEN try_cast(popularity AS FLOAT)
    END AS popularity,
    release_day AS release_date, revenue, runtime, spoken_languages, status, video, vote_average,
    rating, "timestamp", casts, crew
FROM movies_metadata m
LEFT JOIN {{real_dates}} USING (release_date)
JOIN ratings r ON r.movieid = m.id
JOIN credits c ON c.id = m.id
