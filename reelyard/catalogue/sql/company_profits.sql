SELECT name AS company, count(*) AS movie_count,
    sum(coalesce(budget, 0))::BIGINT AS total_budget,
    sum(coalesce(revenue, 0))::BIGINT AS total_revenue,
    total_revenue - total_budget AS profit_loss,
    count(*) FILTER (revenue > 0 AND revenue < budget) AS flop_count
FROM (SELECT DISTINCT movie, budget, revenue, name FROM {{movie_entries}} WHERE kind = 'company' AND name IS NOT NULL)
GROUP BY name
