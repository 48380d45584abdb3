"""Rating filters, validation rules and helpers shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.columns import is_finite
from reelyard.functions.epoch import is_valid_epoch

RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
MIN_LIKE_RATING = 4.0

# The id column of each side of the rating matrix.
ID_COLUMN_BY_SIDE = {"user": "userid", "movie": "movieid"}


def load_ratings(spark: SparkSession, table: str = "ratings") -> DataFrame:
    """Load a catalog table, dropping rows with a null rating. NaN ratings are kept."""
    return spark.table(table).filter(F.col("rating").isNotNull())


def is_usable() -> Column:
    """Return a predicate for rows with a non-null user id, a non-null movie id and a finite rating."""
    return (
        F.col("userid").isNotNull() & F.col("movieid").isNotNull() & is_finite("rating")
    )


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows usable for training. Duplicates and off-scale ratings are kept."""
    return ratings.filter(is_usable())


def select_training_columns(ratings: DataFrame) -> DataFrame:
    """Select only the columns needed for training and evaluation, roughly halving the data size."""
    return ratings.select("userid", "movieid", "rating")


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the usable rows with a timestamp in the years 1970 to 9999."""
    return ratings.filter(is_usable() & is_valid_epoch("timestamp"))


def select_likes(ratings: DataFrame) -> DataFrame:
    """Return the ``userid`` and ``movieid`` of usable ratings of four stars or more, including duplicates."""
    return ratings.filter(is_usable() & (F.col("rating") >= MIN_LIKE_RATING)).select(
        "userid", "movieid"
    )


def rejection_reason() -> Column:
    """Return the first validation failure for a row (missing field or off-scale rating), or null if it is valid."""
    null_checks = [
        F.when(F.isnull(name), f"missing_{name}")
        for name in ("userid", "movieid", "timestamp", "rating")
    ]
    return F.coalesce(
        *null_checks, F.when(~F.col("rating").isin(*RATING_SCALE), "rating_off_scale")
    )


def vote_ordering_key() -> Column:
    """Return a (timestamp, rating) sort key whose maximum per user and movie identifies the latest rating."""
    return F.struct("timestamp", "rating")


def explode_by_side(ratings: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Explode each rating into a user row and a movie row, keyed by ``side`` and ``id``."""
    side_keys = [
        F.struct(F.lit(side).alias("side"), F.col(key).cast("bigint").alias("id"))
        for side, key in ID_COLUMN_BY_SIDE.items()
    ]
    return ratings.select(F.inline(F.array(*side_keys)), *extra_columns)


def totals_by_side(ratings: DataFrame) -> DataFrame:
    """Compute the ``rating_count`` and ``rating_sum`` of usable ratings per ``side`` and ``id`` in a single pass."""
    grouped = explode_by_side(filter_usable_ratings(ratings), "rating").groupBy(
        "side", "id"
    )
    return grouped.agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
