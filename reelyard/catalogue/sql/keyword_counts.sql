WITH texts AS (SELECT id, keywords AS text FROM movie_keywords WHERE id IS NOT NULL)
SELECT entry ->> 'name' AS keyword, count(DISTINCT id) AS movie_count
FROM texts JOIN {{list_entries}} USING (text)
WHERE keyword IS NOT NULL
GROUP BY ALL
