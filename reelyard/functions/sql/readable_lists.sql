-- The values of texts.text that are lists of objects, with those entries and their names as one text.
SELECT text, entries,
    coalesce(array_to_string(list_transform(entries, lambda e: coalesce(e ->> 'name', 'None')), ','), '') AS names
FROM (SELECT text, json_extract(doc, '$[*]') AS entries FROM {{parsed_texts}} WHERE json_type(doc) = 'ARRAY')
WHERE len(list_filter(entries, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
