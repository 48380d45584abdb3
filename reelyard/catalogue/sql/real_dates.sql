-- The release date texts that are a real day written yyyy-MM-dd.
SELECT DISTINCT release_date, try_cast(release_date AS DATE) AS release_day
FROM movies_metadata
WHERE regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(release_date AS DATE)) > 0
