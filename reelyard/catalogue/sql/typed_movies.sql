-- The surviving rows, typed but not yet flattened.
WITH raw_rows AS {{surviving_rows}}
SELECT * RENAME (id AS id_ori, poster_path AS poster_path_ori) FROM {{typed_rows}}
