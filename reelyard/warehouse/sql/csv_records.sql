-- The records of the delivered files. A line starts one if an even number of quotes precedes it.
WITH counted AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
        (sum(quotes) OVER (PARTITION BY dataset, file_name ORDER BY line_id) - quotes) % 2 = 0 AS starts
    FROM csv_lines
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY dataset, file_name ORDER BY line_id) AS number FROM counted
),
records AS (
    SELECT dataset, file_name, min(line_id) AS line_id, number = 1 AS is_header,
        string_agg(line, chr(10) ORDER BY line_id) AS record
    FROM numbered
    GROUP BY dataset, file_name, number
)
SELECT *, list_transform(
    regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
) AS fields
FROM records
WHERE record <> ''
