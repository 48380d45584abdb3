SELECT id, release_date, year(release_day)::INTEGER AS release_year
FROM movies_metadata LEFT JOIN {{real_dates}} USING (release_date)
