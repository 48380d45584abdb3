"""Train/test splitting of ratings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.hashing import hash_fraction, assign_weighted_label
from reelyard.ratings.selection import filter_usable_ratings
from reelyard.sources.scratch import materialize_partitions

DEFAULT_SEED = 42
TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}
USER_MOVIE_KEYS = ("userid", "movieid")


def with_split(
    ratings: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``split`` column with the name of the split that each row is assigned to.

    With ``keys``, assignment is hash-based: rows with equal keys share a split, and adding data never reassigns
    a row. Otherwise each row is assigned at random, and the result is only stable once it is materialized.
    """
    fraction = F.rand(seed) if keys is None else hash_fraction(keys, seed)
    with_fraction = ratings.withColumn("split", fraction)
    return with_fraction.withColumn(
        "split", assign_weighted_label(F.col("split"), weights)
    )


def split_ratings(
    ratings: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] | None = None,
) -> list[DataFrame]:
    """Return one DataFrame per split assigned by :func:`with_split`, in the order of ``weights``.

    The splits are materialized in a single pass, so they stay disjoint and complete across repeated reads.
    """
    return materialize_partitions(
        with_split(ratings, weights, seed, keys), "split", list(weights), "split"
    )


def holdout_split(
    ratings: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> list[DataFrame]:
    """Split the usable ratings by a hash of user and movie, so that duplicate ratings cannot leak across splits."""
    return split_ratings(filter_usable_ratings(ratings), weights, seed, USER_MOVIE_KEYS)
