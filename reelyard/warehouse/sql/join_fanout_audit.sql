WITH counts AS (
    SELECT movieid, count(*) AS rating_rows,
        (SELECT count(*) FROM movies_metadata WHERE id = movieid) AS metadata_rows,
        (SELECT count(*) FROM credits WHERE id = movieid) AS credits_rows
    FROM ratings
    WHERE movieid IS NOT NULL
    GROUP BY movieid
)
SELECT *, rating_rows * metadata_rows * credits_rows AS joined_rows FROM counts WHERE joined_rows <> rating_rows
