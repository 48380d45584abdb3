SELECT map_key, count(*) AS row_count, count(map_value) AS filled_count FROM {{collection_values}} GROUP BY map_key
