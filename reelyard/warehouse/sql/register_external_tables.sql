SELECT dataset AS table_name, column_name, count(line_id) AS row_count,
    count(line_id) - count(v[position]) AS null_count
FROM {{declared_columns}} LEFT JOIN {{checked_records}} USING (dataset)
GROUP BY ALL
