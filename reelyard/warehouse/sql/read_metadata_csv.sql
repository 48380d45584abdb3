SELECT v[1]::BOOLEAN AS adult, v[2] AS belongs_to_collection, v[3]::BIGINT AS budget, v[4] AS genres,
    v[5] AS homepage, v[6]::BIGINT AS id, v[7]::BIGINT AS imdb_id, v[8] AS original_language,
    v[9] AS original_title, v[10] AS overview, v[11]::FLOAT AS popularity, v[12] AS poster_path,
    v[13] AS production_companies, v[14] AS production_countries, v[15]::DATE AS release_date,
    v[16]::BIGINT AS revenue, v[17]::FLOAT AS runtime, v[18] AS spoken_languages, v[19] AS status,
    v[20] AS tagline, v[21] AS title, v[22]::BOOLEAN AS video, v[23]::FLOAT AS vote_average,
    v[24]::INTEGER AS vote_count
FROM {{checked_records}}
WHERE dataset = 'metadata'
