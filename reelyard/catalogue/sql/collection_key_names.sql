SELECT DISTINCT map_key AS key FROM {{collection_values}}
