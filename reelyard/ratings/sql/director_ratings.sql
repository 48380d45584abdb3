WITH texts AS (SELECT id AS id_ori, crew AS text FROM credits),
directing AS (
    SELECT DISTINCT id_ori, try_cast(entry ->> 'id' AS BIGINT) AS person_id,
        min(entry ->> 'name') OVER (PARTITION BY person_id) AS name
    FROM texts JOIN {{list_entries}} USING (text)
    WHERE (entry ->> 'job') = 'Director' AND person_id IS NOT NULL
)
SELECT person_id, name, count(DISTINCT id_ori) AS movie_count, count(*) AS rating_count,
    count(DISTINCT userid) AS user_count, avg(rating) AS mean_rating
FROM directing JOIN {{linked_ratings}} USING (id_ori)
GROUP BY ALL
