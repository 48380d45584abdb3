WITH earners AS (
    SELECT DISTINCT movie, id_ori, budget, revenue, name AS genre, (year(release_day) // 10 * 10)::INTEGER AS decade
    FROM {{movie_entries}} JOIN {{real_dates}} USING (release_date)
    WHERE kind = 'genre' AND name IS NOT NULL AND revenue > 0
)
SELECT genre, decade, count(*) AS movie_count, sum(revenue)::BIGINT AS total_revenue,
    median((revenue - coalesce(budget, 0))::DOUBLE) AS median_profit,
    first(id_ori ORDER BY revenue DESC, id_ori) AS top_id
FROM earners
GROUP BY ALL
