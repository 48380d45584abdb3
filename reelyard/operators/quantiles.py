"""Exact quantiles that scale to groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module instead counts
the values, ranks them with a distributed running total, and selects the quantile with a regular aggregate::

    rank_values(df, ["genre"], "profit").groupBy("genre").agg(interpolated_quantile(0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName, as_column
from reelyard.operators.ranking import with_running_total


def rank_values(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return ``frequency``, ``running_total`` and ``group_total`` for each distinct non-null ``value`` per group."""
    values = df.select(*keys, as_column(value).alias("value")).filter(
        F.col("value").isNotNull()
    )
    frequencies = values.groupBy(*keys, "value").agg(F.count("*").alias("frequency"))
    return with_running_total(frequencies, keys, ["value"], "frequency")


def discrete_quantile(probability: float) -> Column:
    """Aggregate :func:`rank_values` output to the value at 1-based position ``ceil(probability * n)``."""
    return _value_at(F.ceil(F.col("group_total") * probability))


def interpolated_quantile(probability: float) -> Column:
    """Aggregate :func:`rank_values` output by linear interpolation at position ``1 + probability * (n - 1)``."""
    position = 1 + (F.col("group_total") - 1) * probability
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("running_total") >= position, F.col("value"))).cast(
        "double"
    )
