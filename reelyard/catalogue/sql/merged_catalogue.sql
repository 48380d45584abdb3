-- The catalogue with each updated id's rows replaced by its newest scrape.
WITH newest AS {{newest_updates}}
SELECT * FROM movies_metadata ANTI JOIN newest USING (id)
UNION ALL BY NAME
SELECT * FROM newest
