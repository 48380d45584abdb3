-- The collection texts that are one object, as JSON.
WITH texts AS (SELECT belongs_to_collection AS text FROM movies_metadata)
SELECT text, doc FROM {{parsed_texts}} WHERE json_type(doc) = 'OBJECT'
