WITH texts AS (
    UNPIVOT (
        SELECT budget, popularity, release_date, belongs_to_collection, genres, production_companies,
            production_countries
        FROM movies_metadata
    ) ON COLUMNS(*) INTO NAME column_name VALUE text
)
SELECT column_name, text AS raw_value, count(*) AS row_count
FROM texts
WHERE NOT CASE
    WHEN column_name IN ('budget', 'popularity')
        THEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
    WHEN column_name = 'release_date' THEN text IN (SELECT release_date FROM {{real_dates}})
    WHEN column_name = 'belongs_to_collection' THEN text IN (SELECT text FROM {{readable_collections}})
    ELSE text IN (SELECT text FROM {{readable_lists}})
END
GROUP BY ALL
