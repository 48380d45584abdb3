SELECT id_ori, kind, position, entity_code, name FROM {{movie_entries}}
