-- Every non-empty field of the records, with the types that it fits.
SELECT *, list_filter([
    if(regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL, 'integer', NULL),
    if(regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL, 'small integer', NULL),
    if(regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *|NaN'), 'float', NULL),
    if(lower(text) IN ('true', 'false'), 'boolean', NULL),
    if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(text AS DATE)) > 0, 'date', NULL),
    'string'
], lambda kind: kind IS NOT NULL) AS fits
FROM (
    SELECT dataset, line_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS text
    FROM {{csv_records}}
    WHERE NOT is_header
)
WHERE text <> ''
