"""Check approximate and partitioned rating reports against exact counts."""

from collections import Counter

from pyspark.sql import functions as F

from reelyard.duckdb_sql import load_sql
from reelyard.ratings import activity, audience, queries
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_ratings_df,
    collect_rows,
    table,
)


def test_small_audiences_are_counted_exactly(spark, odd_data):
    with connect_duckdb(odd_data) as connection:
        expected = connection.sql(load_sql("exact_audience_per_genre")).fetchall()
    assert_same_rows(queries.approx_audience_per_genre(spark, odd_data), expected)


def test_large_audience_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    ratings = spark.range(200_000).selectExpr(
        "id AS userid", "1L AS movieid", "3F AS rating", "0L AS timestamp"
    )
    links = table(spark, "movieid bigint, tmdbid bigint", [(1, 5)])
    movies = table(spark, "id_ori bigint, genres string", [(5, "[{'name': 'Drama'}]")])
    estimates = {
        row.user_estimate
        for input_df in (ratings, ratings.union(ratings).repartition(3))
        for row in audience.audience_per_genre(input_df, links, movies).collect()
    }
    assert len(estimates) == 1 and abs(estimates.pop() - 200_000) < 0.05 * 200_000


def test_genre_profiles_aggregate_in_bounded_partitions_with_user_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(audience, "RATINGS_PER_TASK", 10, raising=False)
    rating_rows = [(0, n % 4, 1.0 + n % 4) for n in range(100)] + [
        (user, 1, 3.0) for user in range(1, 101)
    ]
    links = table(spark, "movieid bigint, tmdbid bigint", [(0, 5), (1, 6)])
    genres = [(5, "[{'name': 'Drama'}, {'name': 'War'}]"), (6, "[{'name': 'War'}]")]
    movies = table(spark, "id_ori bigint, genres string", genres)
    profiles = audience.user_genre_profiles(
        make_ratings_df(spark, rating_rows), links, movies
    )
    hot_user_profiles = [
        (0, "Drama", 25, 1.0, 2.5, 0.25),
        (0, "War", 50, 1.5, 2.5, 0.5),
    ]
    assert_same_rows(
        profiles,
        hot_user_profiles + [(user, "War", 1, 3.0, 3.0, 1.0) for user in range(1, 101)],
    )
    assert profiles.rdd.getNumPartitions() >= len(rating_rows) / 10


def test_approx_most_rated_movies_match_exact_counts(spark, odd_data):
    counts = Counter(
        row.movieid
        for row in queries.read_raw_ratings(spark, odd_data).collect()
        if row.movieid is not None
    )
    top_movies = queries.approx_most_rated_movies(spark, odd_data).collect()
    assert [(row.rank, row.total_rows) for row in top_movies] == [
        (rank, counts.total()) for rank in range(1, 21)
    ]
    assert [counts[row.movieid] for row in top_movies] == [
        row.row_estimate for row in top_movies
    ]
    assert [row.row_estimate for row in top_movies] == [
        count for _, count in counts.most_common(20)
    ]


def test_most_rated_movies_returns_full_top_n_for_uniform_counts(spark):
    uniform_df = spark.range(60_000).select(F.col("id").alias("movieid"))
    top_movies = activity.most_rated_movies(uniform_df, tracked=100).collect()
    assert len({row.movieid for row in top_movies}) == 20
    assert (
        collect_rows(activity.most_rated_movies(make_ratings_df(spark, [(1, None)])))
        == []
    )
