SELECT (row_number() OVER (ORDER BY vote_count DESC, id_ori, original_title, vote_average))::INTEGER AS rank,
    id_ori, original_title, vote_count, vote_average
FROM {{typed_movies}}
QUALIFY rank <= 21
