-- The numeric facts of a movie, so that reports list them even when there are no movies.
SELECT unnest(['budget', 'popularity', 'revenue', 'runtime', 'vote_average', 'vote_count', 'profit_loss']) AS measure
