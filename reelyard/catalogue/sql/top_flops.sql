SELECT (row_number() OVER (ORDER BY revenue - budget, id_ori, original_title, revenue))::INTEGER AS rank,
    id_ori, original_title, revenue, budget, revenue - budget AS profit_loss
FROM {{typed_movies}}
WHERE revenue > 0 AND revenue - coalesce(budget, 0) < 0
QUALIFY rank <= 10
