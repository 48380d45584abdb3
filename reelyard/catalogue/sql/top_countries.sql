SELECT (row_number() OVER (ORDER BY movie_count DESC, country_code, country_name))::INTEGER AS rank, *
FROM {{movies_per_country}}
QUALIFY rank <= 20
