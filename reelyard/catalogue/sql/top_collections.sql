SELECT (row_number() OVER (ORDER BY movie_count DESC, name))::INTEGER AS rank, *
FROM {{movies_per_collection}}
QUALIFY rank <= 20
