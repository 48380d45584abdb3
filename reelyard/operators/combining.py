"""Helpers for combining partial results into a single report."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def fill_missing_labels(
    df: DataFrame, label_col: str, labels: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing label, with 0 in the ``zero`` columns and null in the others."""
    labels_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    return labels_df.join(df, label_col, "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in zero}
    )
