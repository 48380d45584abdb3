WITH movies AS {{typed_movies}},
texts AS (SELECT unnest([genres, production_companies, production_countries]) AS text FROM movies),
lists AS {{readable_lists}}
SELECT movies.*,
    collection.doc ->> 'id' AS id,
    collection.doc ->> 'name' AS name,
    collection.doc ->> 'poster_path' AS poster_path,
    collection.doc ->> 'backdrop_path' AS backdrop_path,
    companies.names AS production_companies_values,
    countries.names AS production_countries_values,
    genre_list.names AS genres_value
FROM movies
LEFT JOIN {{readable_collections}} AS collection ON collection.text = belongs_to_collection
LEFT JOIN lists AS companies ON companies.text = production_companies
LEFT JOIN lists AS countries ON countries.text = production_countries
LEFT JOIN lists AS genre_list ON genre_list.text = genres
