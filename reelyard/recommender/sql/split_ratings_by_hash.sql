SELECT userid, movieid, rating, "timestamp",
    if(md5(userid || ':' || movieid || ':42') < 'cccd', 'train', 'test') AS split
FROM {{usable_ratings}}
