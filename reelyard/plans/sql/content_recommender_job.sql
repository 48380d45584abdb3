WITH movies AS (SELECT DISTINCT id FROM {{surviving_rows}}),
texts AS (
    SELECT id, 'keyword' AS kind, keywords AS text FROM movie_keywords
    UNION ALL
    SELECT id, 'person', unnest([casts, crew]) FROM credits
),
features AS (
    SELECT DISTINCT id, kind, if(kind = 'keyword', entry ->> 'name', try_cast(entry ->> 'id' AS BIGINT)::TEXT) AS value
    FROM texts JOIN movies USING (id) JOIN {{list_entries}} USING (text)
    WHERE value IS NOT NULL
),
weights AS (
    SELECT *, ln((SELECT count(*) FROM movies) / count(*) OVER (PARTITION BY kind, value)) AS weight FROM features
),
units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit FROM weights WHERE weight > 0
),
pairs AS (
    SELECT a.id AS id_ori, b.id AS related_id, count(*) AS shared_features, sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b USING (kind, value)
    WHERE a.id != b.id
    GROUP BY ALL
)
SELECT id_ori, (row_number() OVER (PARTITION BY id_ori ORDER BY round(similarity, 9) DESC, related_id))::INTEGER AS rank,
    related_id, shared_features, similarity
FROM pairs
QUALIFY rank <= 10
