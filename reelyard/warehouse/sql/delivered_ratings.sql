-- The lines of the rating files, split at every comma and typed.
WITH split AS (
    SELECT file_name, line, string_split(line, ',') AS f FROM csv_lines
    WHERE dataset = 'ratings'
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
)
SELECT file_name,
    try_cast(if(regexp_full_match(f[1], '[+-]?[0-9]+'), f[1], NULL) AS BIGINT) AS userid,
    try_cast(if(regexp_full_match(f[2], '[+-]?[0-9]+'), f[2], NULL) AS BIGINT) AS movieid,
    try_cast(if(regexp_full_match(f[3], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *|NaN'), f[3], NULL) AS FLOAT)
        AS rating,
    try_cast(if(regexp_full_match(f[4], '[+-]?[0-9]+'), f[4], NULL) AS BIGINT) AS "timestamp"
FROM split
WHERE line <> ''
