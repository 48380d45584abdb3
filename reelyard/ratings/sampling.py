"""Sample ratings by user, and reconcile an externally produced sample against the full table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.hashing import hash_fraction
from reelyard.operators.joins import lookup_join
from reelyard.ratings.selection import filter_usable_ratings, vote_ordering_key


def sample_by_user(
    ratings: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return all rows for roughly ``fraction`` of the users. Selection depends only on the user id and the seed."""
    return ratings.filter(hash_fraction(["userid"], seed) < fraction)


def reconcile_sample(sample: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each sampled user, count the movies whose latest rating matches, differs or appears in only one table."""
    sample = filter_usable_ratings(sample)
    user_histories = lookup_join(
        filter_usable_ratings(ratings),
        sample.select("userid").distinct(),
        "userid",
        "left_semi",
    )
    combined = sample.select(
        "userid", "movieid", vote_ordering_key().alias("sampled")
    ).unionByName(
        user_histories.select("userid", "movieid", vote_ordering_key().alias("full")),
        allowMissingColumns=True,
    )
    latest_ratings = combined.groupBy("userid", "movieid").agg(
        F.max("sampled")["rating"].alias("sampled"),
        F.max("full")["rating"].alias("full"),
    )
    sample_rating = F.col("sampled")
    full_rating = F.col("full")
    return latest_ratings.groupBy("userid").agg(
        F.count_if(sample_rating == full_rating).alias("same_count"),
        F.count_if(sample_rating != full_rating).alias("changed_count"),
        F.count_if(full_rating.isNull()).alias("sample_only_count"),
        F.count_if(sample_rating.isNull()).alias("full_only_count"),
    )
