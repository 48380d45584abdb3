SELECT id, release_date, coalesce(release_year, 0) AS release_year FROM {{release_years}}
