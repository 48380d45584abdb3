SELECT (row_number() OVER (ORDER BY budget DESC, id_ori, original_title, revenue))::INTEGER AS rank,
    id_ori, original_title, budget, revenue
FROM {{typed_movies}}
QUALIFY rank <= 10
