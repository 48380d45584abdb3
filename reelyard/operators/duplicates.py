"""Duplicate detection and deduplication by key columns. Null keys compare as equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.ranking import ascending, top_per_group


def find_duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def count_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicated keys (``group_count``) and their rows (``duplicate_rows``, null if none) in a single row."""
    return find_duplicate_groups(df, keys).agg(
        F.count("*").alias("group_count"), F.sum("row_count").alias("duplicate_rows")
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (ascending, nulls last), or an arbitrary row if omitted."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_per_group(df, keys, ascending(order_by), 1, rank="_rank").drop("_rank")
