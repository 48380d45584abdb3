"""Screen the recommender's input for sudden bursts of ratings from users who rated only one movie."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.concurrency import map_concurrently
from reelyard.functions.epoch import to_utc_date
from reelyard.operators.joins import lookup_join
from reelyard.ratings.selection import filter_dated_ratings, filter_usable_ratings
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.store import Snapshot, TableStore

BURSTS_TABLE = "bursts"
SCREENED_TABLE = "screened_ratings"
QUARANTINE_TABLE = "suspect_ratings"


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for burst detection.

    A movie has a burst on a day if its rating count is at least ``min_ratings`` and exceeds ``factor`` times
    its daily mean over the preceding ``prior_days``.
    """

    min_ratings: int = 5
    factor: int = 5
    prior_days: int = 28


def screen_ratings(
    store: TableStore, ratings: DataFrame, rule: BurstRule = BurstRule()
) -> Snapshot:
    """Commit the suspect ratings, the remaining usable ratings and a burst report as a single version.

    A rating is suspect if it falls in a burst and its user has no usable rating, dated or not, for any other movie.
    Rows are stored unchanged, including duplicates. Only ratings within bursts are joined to the single-movie users.
    """
    usable_ratings = filter_usable_ratings(ratings)
    keyed_ratings = usable_ratings.select(
        _movie_day_key(to_utc_date("timestamp")), "userid", F.struct("*").alias("vote")
    )
    with scratch_scope(), store.commit() as txn:
        bursts = materialize(find_bursts(ratings, rule), "bursts")
        burst_days = bursts.select(_movie_day_key(F.col("rating_day")))
        single_movie_users = materialize(
            find_single_movie_users(ratings).withColumn("suspect", F.lit(True)),
            "accounts",
        )
        burst_ratings = lookup_join(keyed_ratings, burst_days, "movie_day", "left_semi")
        flagged_ratings = lookup_join(
            burst_ratings, single_movie_users, "userid", "left"
        ).fillna({"suspect": False})
        flagged_ratings = materialize(flagged_ratings, "burst-ratings")
        non_burst_ratings = lookup_join(
            keyed_ratings, burst_days, "movie_day", "left_anti"
        )
        outputs = {
            QUARANTINE_TABLE: flagged_ratings.filter("suspect").select("vote.*"),
            SCREENED_TABLE: non_burst_ratings.select("vote.*").unionByName(
                flagged_ratings.filter("NOT suspect").select("vote.*")
            ),
            BURSTS_TABLE: bursts.join(
                _summarize_burst_impact(flagged_ratings), ["movieid", "rating_day"]
            ),
        }
        map_concurrently(
            store.spark, lambda name: txn.write(name, outputs[name]), outputs
        )
    return store.snapshot()


def find_bursts(ratings: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return each burst's ``movieid``, UTC ``rating_day``, ``rating_count`` and trailing-window ``prior_count``.

    The window runs over daily totals, so its size is bounded by the number of days rather than the number of ratings.
    """
    by_movie_day = filter_dated_ratings(ratings).groupBy(
        "movieid", to_utc_date("timestamp").alias("rating_day")
    )
    trailing_window = (
        Window.partitionBy("movieid")
        .orderBy(F.unix_date("rating_day"))
        .rangeBetween(-rule.prior_days, -1)
    )
    count = F.col("rating_count")
    prior_count = F.col("prior_count")
    daily_counts = by_movie_day.agg(F.count("*").alias("rating_count"))
    daily_counts = daily_counts.withColumn(
        "prior_count", F.coalesce(F.sum(count).over(trailing_window), F.lit(0))
    )
    return daily_counts.filter(
        (count >= rule.min_ratings)
        & (rule.prior_days * count > rule.factor * prior_count)
    )


def find_single_movie_users(ratings: DataFrame) -> DataFrame:
    """Return the ``userid`` of each user whose usable ratings are all for the same movie."""
    users = (
        filter_usable_ratings(ratings)
        .groupBy("userid")
        .agg((F.min("movieid") == F.max("movieid")).alias("single"))
    )
    return users.filter("single").select("userid")


def _movie_day_key(day: Column) -> Column:
    return F.struct("movieid", day.alias("rating_day")).alias("movie_day")


def _summarize_burst_impact(flagged_ratings: DataFrame) -> DataFrame:
    """Return each burst's suspect rating and user counts, and its mean rating with and without suspect ratings."""
    is_suspect = F.col("suspect")
    rating = F.col("vote.rating")
    return flagged_ratings.groupBy("movie_day.movieid", "movie_day.rating_day").agg(
        F.count_if(is_suspect).alias("suspect_count"),
        F.count_distinct(F.when(is_suspect, F.col("userid"))).alias("suspect_users"),
        F.avg(rating).alias("mean_rating"),
        F.avg(F.when(~is_suspect, rating)).alias("kept_mean"),
    )
