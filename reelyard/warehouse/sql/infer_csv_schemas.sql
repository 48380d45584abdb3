WITH headers AS (SELECT dataset, arg_min(fields, file_name) AS names FROM {{csv_records}} WHERE is_header GROUP BY ALL),
headings AS (SELECT dataset, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
SELECT dataset, position::INTEGER AS position, column_name,
    CASE
        WHEN bool_and(list_contains(fits, 'integer')) THEN 'integer'
        WHEN bool_and(list_contains(fits, 'float')) THEN 'float'
        WHEN bool_and(list_contains(fits, 'boolean')) THEN 'boolean'
        WHEN bool_and(list_contains(fits, 'date')) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_count
FROM headings LEFT JOIN {{csv_fields}} USING (dataset, position)
GROUP BY ALL
