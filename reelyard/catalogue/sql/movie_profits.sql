SELECT id, budget, revenue, coalesce(revenue, 0) - coalesce(budget, 0) AS profit_loss FROM {{typed_figures}}
