"""Deterministic hash bucketing of keys, for splits and samples that must stay stable as the data grows."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName, as_column

_HASH_BUCKETS = 16**4


def hash_fraction(keys: Sequence[ColumnOrName], seed: int) -> Column:
    """Hash the keys to a number in [0, 1), using the first four hex digits of the MD5 of ``key:...:seed``.

    The result is reproducible in any engine. It is null if any key is null.
    """
    parts = [
        part for key in keys for part in (as_column(key).cast("string"), F.lit(":"))
    ]
    digest = F.md5(F.concat(*parts, F.lit(str(seed))))
    return F.conv(F.substring(digest, 1, 4), 16, 10).cast("int") / _HASH_BUCKETS


def assign_weighted_label(fraction: Column, weights: Mapping[str, float]) -> Column:
    """Return the label whose interval of [0, 1) contains the fraction. Intervals are proportional to the weights."""
    total_weight = math.fsum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative or all zero, got {dict(weights)}"
        )
    *leading_labels, last_label = weights
    label = F.lit(last_label)
    for name, cumulative_weight in reversed(
        list(zip(leading_labels, accumulate(weights.values())))
    ):
        label = F.when(fraction < cumulative_weight / total_weight, name).otherwise(
            label
        )
    return label
