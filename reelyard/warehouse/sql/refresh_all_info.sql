WITH merged AS {{merged_catalogue}}
SELECT id, count(*) AS row_count, max(budget) AS max_budget, max(revenue) AS max_revenue,
    max(popularity) FILTER (NOT isnan(popularity)) AS max_popularity,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM (WITH movies_metadata AS (FROM merged) FROM {{all_info_by_equal_ids}})
GROUP BY id
