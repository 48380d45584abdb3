WITH fans AS (SELECT *, count(*) OVER (PARTITION BY movieid) AS likes FROM {{distinct_likes}}),
pairs AS (
    SELECT a.movieid, b.movieid AS similar_movieid, a.likes, b.likes AS partner_likes, count(*) AS shared_users
    FROM fans a JOIN fans b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT movieid,
    (row_number() OVER (
        PARTITION BY movieid ORDER BY shared_users * shared_users / partner_likes DESC, similar_movieid
    ))::INTEGER AS rank,
    similar_movieid, shared_users, shared_users / sqrt(likes * partner_likes) AS similarity
FROM pairs
QUALIFY rank <= 10
