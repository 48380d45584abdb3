WITH texts AS (
    SELECT id, unnest(['cast', 'crew']) AS kind, unnest([casts, crew]) AS text
    FROM (SELECT DISTINCT * FROM credits WHERE id IS NOT NULL)
)
SELECT id, kind, position, try_cast(entry ->> 'id' AS BIGINT) AS person_id, entry ->> 'name' AS name,
    entry ->> if(kind = 'cast', 'character', 'job') AS credit
FROM texts JOIN {{list_entries}} USING (text)
