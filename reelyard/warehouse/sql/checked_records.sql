-- Each record with one value per declared column, null where the field is absent or does not fit.
SELECT dataset, file_name, line_id, record, len(fields)::INTEGER AS field_count,
    list(if(list_contains(fits, declared_type), text, NULL) ORDER BY position) AS v,
    arg_min(column_name, position) FILTER (NOT list_contains(fits, declared_type)) AS first_misfit
FROM {{csv_records}}
JOIN {{declared_columns}} USING (dataset)
LEFT JOIN {{csv_fields}} USING (dataset, line_id, position)
WHERE NOT is_header
GROUP BY ALL
