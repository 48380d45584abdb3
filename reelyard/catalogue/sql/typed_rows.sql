-- The relation raw_rows with budget and popularity as numbers and placeholders in its empty lists.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(budget, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(split_part(budget, '.', 1) AS BIGINT)
        WHEN regexp_full_match(budget, ' *[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+ *')
            THEN try_cast(trunc(try_cast(budget AS DOUBLE)) AS BIGINT)
    END AS budget,
    CASE WHEN regexp_full_match(popularity, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
        THEN try_cast(popularity AS FLOAT)
    END AS popularity,
    if(genres = '[]', '[{''id'': 0, ''name'': ''Unknown''}]', genres) AS genres,
    if(production_companies = '[]', '[{''name'': ''Unknown'', ''id'': 0}]', production_companies)
        AS production_companies,
    if(production_countries = '[]', '[{''iso_3166_1'': ''Unknown'', ''name'': ''Unknown''}]', production_countries)
        AS production_countries
)
FROM raw_rows
