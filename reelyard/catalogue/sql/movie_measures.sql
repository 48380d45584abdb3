-- The numeric facts of the cleaned movies in long form, null where a fact is null or NaN.
SELECT movie, id_ori,
    unnest(['budget', 'popularity', 'revenue', 'runtime', 'vote_average', 'vote_count', 'profit_loss']) AS measure,
    nullif(unnest([
        budget::DOUBLE, popularity::DOUBLE, revenue::DOUBLE, runtime::DOUBLE, vote_average::DOUBLE, vote_count::DOUBLE,
        (coalesce(revenue, 0) - coalesce(budget, 0))::DOUBLE
    ]), 'NaN') AS x
FROM (SELECT *, row_number() OVER () AS movie FROM {{typed_movies}})
