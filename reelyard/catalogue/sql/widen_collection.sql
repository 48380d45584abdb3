SELECT m.id AS id_ori, m.poster_path AS poster_path_ori,
    doc ->> 'backdrop_path' AS backdrop_path,
    doc ->> 'id' AS id,
    doc ->> 'name' AS name,
    doc ->> 'original_name' AS original_name,
    doc ->> 'poster_path' AS poster_path
FROM movies_metadata m LEFT JOIN {{readable_collections}} ON text = belongs_to_collection
