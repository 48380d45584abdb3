WITH originals AS (
    SELECT DISTINCT ON (id) * FROM movies_metadata m WHERE id IS NOT NULL ORDER BY m
),
scrapes AS (
    SELECT DISTINCT ON (id, updated_at) * FROM metadata_updates WHERE id IS NOT NULL ORDER BY update_id DESC
),
records AS (
    SELECT id, update_id, updated_at AS valid_from, title, vote_count,
        row(*COLUMNS(* EXCLUDE (update_id, updated_at))) AS record
    FROM (FROM originals UNION ALL BY NAME FROM scrapes)
),
changes AS (
    FROM records QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT id, (count(update_id) OVER by_time)::INTEGER AS version, update_id, valid_from,
        lead(valid_from) OVER by_time AS valid_to, title, vote_count
    FROM changes
    WINDOW by_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
),
counts AS (
    SELECT id, version, count(*) AS rating_count
    FROM versions JOIN (SELECT id_ori AS id, "timestamp"::HUGEINT * 1000000 AS micros FROM {{linked_ratings}}) USING (id)
    WHERE micros IS NOT NULL
        AND coalesce(epoch_us(valid_from) <= micros, true) AND coalesce(micros < epoch_us(valid_to), true)
    GROUP BY ALL
)
SELECT versions.*, coalesce(rating_count, 0) AS rating_count FROM versions LEFT JOIN counts USING (id, version)
