-- Each distinct value of texts.text with its doc: the same value as JSON, or null if it is not well formed.
WITH tokenized AS (
    SELECT text, regexp_extract_all(text, '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[^''"]+|.') AS tokens
    FROM (SELECT DISTINCT text FROM texts)
),
rewritten AS (
    SELECT text, array_to_string(list_transform(tokens, lambda token:
        CASE
            WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || (token[2:-2])
                .replace('\\', '\x5c').replace('\''', '''').replace('\"', '"').replace('"', '\"')
                .replace('\x', '\u00').replace(chr(10), '\n').replace(chr(9), '\t') || '"'
            ELSE replace(token, 'None', 'null')
        END), '') AS json_text
    FROM tokenized
)
SELECT text, try_cast(json_text AS JSON) AS doc FROM rewritten
