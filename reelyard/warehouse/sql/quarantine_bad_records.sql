SELECT dataset, file_name,
    CASE
        WHEN field_count < len(v) THEN 'too_few_fields'
        WHEN field_count > len(v) THEN 'too_many_fields'
        ELSE 'bad_value'
    END AS reason,
    if(field_count = len(v), first_misfit, NULL) AS column_name, field_count, record
FROM {{checked_records}}
WHERE field_count <> len(v) OR first_misfit IS NOT NULL
