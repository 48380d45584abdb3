SELECT id, map_key, doc ->> map_key AS map_value
FROM (
    SELECT id, doc, unnest(json_keys(doc)) AS map_key
    FROM movies_metadata JOIN {{readable_collections}} ON text = belongs_to_collection
)
