SELECT * EXCLUDE (file_name) FROM {{delivered_ratings}} WHERE rating IS NOT NULL
