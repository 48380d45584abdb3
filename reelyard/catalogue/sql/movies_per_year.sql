SELECT coalesce(year(release_day), 0)::INTEGER AS release_year, count(*) AS movie_count
FROM {{typed_movies}} LEFT JOIN {{real_dates}} USING (release_date)
WHERE release_date IS NOT NULL
GROUP BY ALL
ORDER BY release_year
