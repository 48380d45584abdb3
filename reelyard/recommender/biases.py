"""Estimate movie and user rating biases."""

from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.alternating import AlternatingBlocks
from reelyard.operators.batches import register_pickle_by_value
from reelyard.operators.combining import union_with_labels
from reelyard.ratings.selection import ID_COLUMN_BY_SIDE, filter_usable_ratings


class _DampedMeanRule(NamedTuple):
    """Update rule that sets a bias (a length-1 vector) to the damped mean residual given the other side's biases."""

    global_mean: float
    damping: float
    size: int = 1
    dtype: type = np.float64

    def sums(self, biases: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        return (ratings - self.global_mean - biases[:, :, 0]).sum(axis=1, keepdims=True)

    def solve(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return sums / (counts[:, None] + self.damping)

    def fit(self, biases: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        return self.solve(self.sums(biases, ratings), np.full(*ratings.shape))


def fit_biases(
    ratings: DataFrame, passes: int = 10, damping: float = 10.0
) -> DataFrame:
    """Return the ``rating_count`` and ``bias`` per ``side`` and ``id``, with the ``global_mean`` the biases offset.

    Each pass updates the movie biases and then the user biases, setting each to its mean residual given the other
    side. ``damping`` is a pseudo-count that shrinks the bias of ids with few ratings towards 0.

    The ratings are partitioned once by user and once by movie; after that only the biases are shuffled.
    """
    if passes < 1:
        raise ValueError(f"passes must be positive, got {passes}")
    ratings = filter_usable_ratings(ratings).select("userid", "movieid", "rating")
    rating_count, global_mean = ratings.agg(
        F.count("*"), F.avg("rating").cast("double")
    ).first()
    with closing(
        AlternatingBlocks(
            ratings, list(ID_COLUMN_BY_SIDE.values()), "rating", rating_count
        )
    ) as blocks:
        bias_dfs = blocks.fit(
            _DampedMeanRule(global_mean, damping), F.array(F.lit(0.0)), passes
        )
    bias_columns = [
        F.col("vector")[0].alias("bias"),
        F.lit(global_mean).cast("double").alias("global_mean"),
    ]
    return union_with_labels(dict(zip(ID_COLUMN_BY_SIDE, bias_dfs)), "side").select(
        "side", "id", "rating_count", *bias_columns
    )


register_pickle_by_value(__name__)
