WITH chart AS (
    SELECT movieid, count(*) AS like_count, row_number() OVER (ORDER BY count(*) DESC, movieid) AS place
    FROM {{distinct_likes}}
    GROUP BY movieid
),
candidates AS (
    SELECT userid, unnest(generate_series(1, count(*) + 10)) AS place FROM ratings
    WHERE userid IS NOT NULL
    GROUP BY userid
)
SELECT userid, (row_number() OVER (PARTITION BY userid ORDER BY place))::INTEGER AS rank, movieid, like_count
FROM candidates JOIN chart USING (place) ANTI JOIN ratings USING (userid, movieid)
QUALIFY rank <= 10
