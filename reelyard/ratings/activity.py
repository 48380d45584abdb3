"""Statistics computed from the ratings alone: per-movie summaries, monthly activity and data skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.epoch import format_year_month, utc_month_start
from reelyard.operators.frequent import SKETCH_CAPACITY, find_frequent_values
from reelyard.operators.quantiles import discrete_quantile
from reelyard.operators.ranking import with_running_total
from reelyard.ratings.selection import (
    explode_by_side,
    filter_dated_ratings,
    totals_by_side,
    filter_usable_ratings,
)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return rating and user counts, mean, stddev, quartiles and first and last timestamps per ``movieid``."""
    ratings = filter_usable_ratings(ratings)
    value_counts = ratings.groupBy(
        "movieid", F.col("rating").cast("double").alias("value")
    ).agg(
        F.count("*").alias("frequency"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    count, total, sum_squares = (
        F.sum(F.col("frequency") * F.col("value") ** power) for power in range(3)
    )
    sum_squared_deviations = F.when(
        F.count("*") > 1, F.abs(sum_squares * count - total * total) / count
    ).otherwise(0.0)
    stats = (
        with_running_total(value_counts, ["movieid"], ["value"], "frequency")
        .groupBy("movieid")
        .agg(
            F.sum("frequency").alias("rating_count"),
            (total / count).alias("mean_rating"),
            F.sqrt(F.try_divide(sum_squared_deviations, count - 1)).alias(
                "stddev_rating"
            ),
            discrete_quantile(0.25).alias("p25"),
            discrete_quantile(0.75).alias("p75"),
            F.min("first").alias("first_timestamp"),
            F.max("last").alias("last_timestamp"),
        )
    )
    user_counts = ratings.groupBy("movieid").agg(
        F.count_distinct("userid").alias("user_count")
    )
    return stats.join(user_counts, "movieid").select(
        *stats.columns[:2], "user_count", *stats.columns[2:]
    )


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Return the rating count, mean rating, and counts of active and new users and movies per UTC month."""
    activity_by_id = (
        explode_by_side(
            filter_dated_ratings(ratings).withColumn(
                "month", utc_month_start("timestamp")
            ),
            "month",
            "rating",
        )
        .groupBy("side", "id", "month")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
        .withColumn(
            "is_new",
            F.col("month") == F.min("month").over(Window.partitionBy("side", "id")),
        )
    )
    is_user = F.col("side") == "user"
    is_new = F.col("is_new")
    rating_count = F.sum(F.when(is_user, F.col("ratings")))
    monthly_stats = activity_by_id.groupBy("month").agg(
        rating_count.alias("rating_count"),
        (F.sum(F.when(is_user, F.col("stars"))) / rating_count).alias("mean_rating"),
        F.count_if(is_user).alias("user_count"),
        F.count_if(~is_user).alias("movie_count"),
        F.count_if(is_user & is_new).alias("new_users"),
        F.count_if(~is_user & is_new).alias("new_movies"),
    )
    return monthly_stats.select(
        format_year_month("month").alias("rating_month"), *monthly_stats.columns[1:]
    )


def rating_count_distribution(ratings: DataFrame) -> DataFrame:
    """Return a histogram of users and movies by rating count, with buckets starting at powers of two."""
    bucket = F.expr("shiftleft(1L, length(bin(rating_count)) - 1)").alias("lo")
    buckets = totals_by_side(ratings).groupBy("side", bucket)
    buckets = buckets.agg(
        F.count("*").alias("id_count"), F.sum("rating_count").alias("rating_count")
    )
    total = F.sum("rating_count").over(Window.partitionBy("side"))
    return buckets.withColumn("rating_share", F.col("rating_count") / total)


def most_rated_movies(
    ratings: DataFrame, n: int = 20, tracked: int = SKETCH_CAPACITY
) -> DataFrame:
    """Estimate the top ``n`` movies by row count, as ``rank``, ``movieid``, ``row_estimate`` and ``total_rows``.

    Falls back to exact counts if the distribution is so uniform that the sketch finds fewer than ``n`` heavy hitters.
    """
    estimates, total_rows = find_frequent_values(ratings, "movieid", n, tracked)
    if len(estimates) < n and sum(estimates.values()) != total_rows:
        exact_counts = (
            ratings.filter(F.col("movieid").isNotNull()).groupBy("movieid").count()
        )
        estimates = dict(exact_counts.orderBy(F.desc("count"), "movieid").take(n))
    ranked = sorted(estimates.items(), key=lambda entry: (-entry[1], entry[0]))
    rows = [
        (rank, movieid, estimate, total_rows)
        for rank, (movieid, estimate) in enumerate(ranked, 1)
    ]
    schema = "rank int, movieid bigint, row_estimate bigint, total_rows bigint"
    return ratings.sparkSession.createDataFrame(rows, schema)
