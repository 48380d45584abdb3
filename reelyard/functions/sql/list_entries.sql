-- One row per entry of each readable list among texts.text.
SELECT text, names, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS entry
FROM {{readable_lists}}
