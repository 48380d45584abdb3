-- Each pair of a user and a movie that they gave four stars or more.
SELECT DISTINCT userid, movieid FROM {{usable_ratings}} WHERE rating >= 4
