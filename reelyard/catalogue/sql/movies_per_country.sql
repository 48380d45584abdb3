SELECT entity_code AS country_code, name AS country_name, count(*) AS movie_count FROM {{movie_entries}}
WHERE kind = 'country' AND names <> ''
GROUP BY ALL
ORDER BY movie_count DESC, country_code, country_name
