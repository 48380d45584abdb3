SELECT (row_number() OVER (ORDER BY revenue DESC, id_ori, original_title, budget))::INTEGER AS rank,
    id_ori, original_title, revenue, budget
FROM {{typed_movies}}
QUALIFY rank <= 10
