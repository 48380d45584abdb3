"""Approximate most frequent values (heavy hitters) of a column, computed in one pass with fixed memory."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column

# With this many counters, the estimation error is at most 0.022% of the total row count.
SKETCH_CAPACITY = 10_000

_MERGE_GROUPS = 256


class FrequentValues(NamedTuple):
    """Estimated row counts per value in descending order, and the exact number of non-null rows."""

    estimates: dict[Any, int]
    total: int


def find_frequent_values(
    df: DataFrame, column: str, n: int, capacity: int = SKETCH_CAPACITY
) -> FrequentValues:
    """Return up to ``n`` of the most frequent non-null values, using a Misra-Gries sketch.

    Values whose counts are within the sketch's error bound are omitted. Sketches are merged in two stages,
    so no single task receives a sketch from every input partition.
    """
    values = df.select(
        as_column(column).alias("value"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = (
        values.filter(F.col("value").isNotNull())
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {n})"
        ).alias("top"),
        F.sum("rows").alias("total"),
    )
    result = merged.first()
    if result is None:
        return FrequentValues({}, 0)
    return FrequentValues(
        {entry["item"]: entry["count"] for entry in result.top}, result.total
    )
