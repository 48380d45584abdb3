"""Ratings joined to the catalogue and analysed by genre, director and numeric movie attributes.

Ratings join to the catalogue through ``links``, which maps each ``movieid`` to a catalogue id. Where possible,
ratings are pre-aggregated per movie so that only the aggregates are joined.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.catalogue.entities import extract_directors, extract_movie_genres
from reelyard.catalogue.reports import with_profit
from reelyard.catalogue.statistics import MEASURE_COLUMNS
from reelyard.functions.epoch import utc_year
from reelyard.operators.combining import fill_missing_labels
from reelyard.operators.correlation import (
    correlate_with_samples,
    pooled_moments,
    sample_moments,
)
from reelyard.operators.joins import Salting, lookup_join
from reelyard.operators.ranking import top_per_group
from reelyard.ratings.selection import filter_dated_ratings, filter_usable_ratings
from reelyard.sources.scratch import materialize

RATINGS_PER_TASK = 1_000_000

# A theta sketch retains 2**14 hashes: it is exact up to that many users, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def catalogue_ids(links: DataFrame) -> DataFrame:
    """Map each ``movieid`` to its catalogue id (``id_ori``), dropping movies that have none."""
    return links.filter(F.col("tmdbid").isNotNull()).select(
        "movieid", F.col("tmdbid").alias("id_ori")
    )


def get_movie_titles(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Map each ``movieid`` to its lexicographically first title in the cleaned catalogue, dropping untitled movies."""
    titles = (
        movies.groupBy("id_ori")
        .agg(F.min("title").alias("title"))
        .filter(F.col("title").isNotNull())
    )
    return lookup_join(catalogue_ids(links), titles, "id_ori").select(
        "movieid", "title"
    )


def totals_per_catalogue_id(
    ratings: DataFrame, links: DataFrame, *group_columns: str
) -> DataFrame:
    """Return ``rating_count`` and ``rating_sum`` per ``id_ori`` and ``group_columns``, across all linked movie ids."""
    return (
        filter_usable_ratings(ratings)
        .groupBy("movieid", *group_columns)
        .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .join(catalogue_ids(links), "movieid")
        .groupBy("id_ori", *group_columns)
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )


def genre_ratings_by_year(
    ratings: DataFrame, links: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return rating count, mean and movie count per ``genre`` and UTC ``rating_year``. Undated ratings get year 0."""
    year = F.coalesce(utc_year("timestamp"), F.lit(0))
    totals = totals_per_catalogue_id(
        ratings.withColumn("rating_year", year), links, "rating_year"
    )
    by_genre = totals.join(extract_movie_genres(movies), "id_ori").groupBy(
        "genre", "rating_year"
    )
    return by_genre.agg(*_count_and_mean(), F.count("*").alias("movie_count"))


def top_rated_per_genre(
    ratings: DataFrame,
    links: DataFrame,
    movies: DataFrame,
    n: int = 10,
    min_ratings: int = 20,
) -> DataFrame:
    """Return each genre's top ``n`` movies by mean rating, among those with at least ``min_ratings`` ratings."""
    totals = totals_per_catalogue_id(ratings, links).filter(
        F.col("rating_count") >= min_ratings
    )
    rated_movies = totals.withColumn(
        "mean_rating", F.col("rating_sum") / F.col("rating_count")
    )
    order_by = [F.desc("mean_rating"), F.desc("rating_count"), "id_ori"]
    top_movies = top_per_group(
        rated_movies.join(extract_movie_genres(movies), "id_ori"),
        ["genre"],
        order_by,
        n,
    )
    return top_movies.select("genre", "rank", "id_ori", "rating_count", "mean_rating")


def audience_per_genre(
    ratings: DataFrame, links: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the rating count and approximate distinct user count per ``genre`` and ``rating_year``.

    Year 0 is the all-years rollup. It merges the yearly sketches, so the ratings are read once and never shuffled
    by user. The estimates depend only on the set of users, not on duplicates or row order.
    """
    dated_ratings = filter_dated_ratings(ratings).select(
        "userid", "movieid", utc_year("timestamp").alias("year")
    )
    return (
        lookup_join(dated_ratings, _genres_by_movieid(links, movies), "movieid")
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("ratings"),
            F.theta_sketch_agg("userid", _SKETCH_BITS).alias("users"),
        )
        .withColumn("rating_year", F.explode(F.array("year", F.lit(0))))
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.theta_sketch_estimate(F.theta_union_agg("users", _SKETCH_BITS)).alias(
                "user_estimate"
            ),
        )
    )


def user_genre_profiles(
    ratings: DataFrame, links: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the rating count, mean and share of the user's ratings per user and genre, plus the user's overall mean.

    Ratings are repartitioned by user before the genre explode to bound partition size. Hot user keys are salted.
    """
    ratings = filter_usable_ratings(ratings).select("userid", "movieid", "rating")
    num_partitions = max(
        math.ceil(ratings.count() / RATINGS_PER_TASK),
        ratings.sparkSession.sparkContext.defaultParallelism,
    )
    salting = Salting.measure(ratings, "userid", num_partitions)
    genres = (
        _genres_by_movieid(links, movies)
        .groupBy("movieid")
        .agg(F.collect_list("genre").alias("genres"))
    )
    genre_ratings = lookup_join(
        ratings, materialize(genres, "genre-lists"), "movieid", "left"
    )

    # Also count every rating under a null genre, which serves as the rollup row for the user's overall totals.
    genre = F.explode(
        F.array_append(F.coalesce("genres", F.array()), F.lit(None).cast("string"))
    )
    genre_ratings = (
        salting.spread(genre_ratings)
        .repartition(num_partitions, *salting.join_columns)
        .withColumn("genre", genre)
    )
    totals = genre_ratings.groupBy(*salting.join_columns, "genre")
    totals = totals.agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
    if salting.ways:
        totals = totals.repartition(num_partitions, "userid")

    def get_user_rollup(column: str) -> Column:
        return F.max(F.when(F.isnull("genre"), F.col(column))).over(
            Window.partitionBy("userid")
        )

    metrics = {
        "user_mean": get_user_rollup("mean_rating"),
        "rating_share": F.col("rating_count") / get_user_rollup("rating_count"),
    }
    return (
        totals.groupBy("userid", "genre")
        .agg(*_count_and_mean())
        .withColumns(metrics)
        .filter("genre IS NOT NULL")
    )


def director_ratings(
    ratings: DataFrame, links: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return rated movie, rating and distinct user counts and the mean rating for each director with a rated movie."""
    directors = materialize(extract_directors(credits), "directors")
    names = directors.groupBy("person_id").agg(F.min("name").alias("name"))
    totals = lookup_join(
        directors, totals_per_catalogue_id(ratings, links), "id_ori"
    ).groupBy("person_id")
    totals = totals.agg(F.count("*").alias("movie_count"), *_count_and_mean())

    user_movies = filter_usable_ratings(ratings).select("userid", "movieid")
    user_counts = lookup_join(
        user_movies, _rekey_by_movieid(links, directors.drop("name")), "movieid"
    ).groupBy("person_id")
    user_counts = user_counts.agg(F.count_distinct("userid").alias("user_count"))
    report = totals.join(user_counts, "person_id").join(names, "person_id")
    return report.select(
        "person_id", "name", "movie_count", "rating_count", "user_count", "mean_rating"
    )


def rating_correlations(
    ratings: DataFrame, links: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the correlation between each numeric movie ``measure`` and the movie's individual ratings."""
    moments = (
        filter_usable_ratings(ratings).groupBy("movieid").agg(*sample_moments("rating"))
    )
    moments = (
        moments.join(catalogue_ids(links), "movieid")
        .groupBy("id_ori")
        .agg(*pooled_moments())
    )
    rated_movies = lookup_join(
        with_profit(movies), materialize(moments, "rating-moments"), "id_ori"
    )
    return fill_missing_labels(
        correlate_with_samples(rated_movies, MEASURE_COLUMNS),
        "measure",
        MEASURE_COLUMNS,
        zero=["pair_count"],
    )


def _count_and_mean() -> list[Column]:
    count = F.sum("rating_count")
    return [
        count.alias("rating_count"),
        (F.sum("rating_sum") / count).alias("mean_rating"),
    ]


def _genres_by_movieid(links: DataFrame, movies: DataFrame) -> DataFrame:
    return _rekey_by_movieid(links, extract_movie_genres(movies))


def _rekey_by_movieid(links: DataFrame, df: DataFrame) -> DataFrame:
    """Rekey ``df`` from ``id_ori`` to ``movieid``, materializing the result so that its actual size is known."""
    return materialize(
        lookup_join(catalogue_ids(links), df, "id_ori").drop("id_ori"), "movie-facts"
    )
