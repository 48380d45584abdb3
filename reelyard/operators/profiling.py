"""Table profiling: row counts, missing values and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampNTZType, TimestampType

from reelyard.functions.columns import as_column, is_missing
from reelyard.operators.combining import union_with_labels, fill_missing_labels
from reelyard.operators.quantiles import discrete_quantile, rank_values

# Approximate quartiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000

_UNPROFILED_TYPES = (BooleanType, TimestampType, TimestampNTZType)


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (as ``file_name``), ``row_count`` and ``column_count``."""
    sizes = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    }
    return union_with_labels(sizes, "file_name")


def missing_counts(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per ``column_name`` as ``missing_count``, skipping boolean and timestamp columns."""
    return row_and_missing_counts(df).drop("row_count")


def row_and_missing_counts(df: DataFrame) -> DataFrame:
    """Compute :func:`missing_counts` and the table's ``row_count`` in a single pass."""
    profiled_fields = [
        field
        for field in df.schema
        if not isinstance(field.dataType, _UNPROFILED_TYPES)
    ]
    predicates = {
        field.name: is_missing(field.name, field.dataType) for field in profiled_fields
    }
    return _count_per_column(df, predicates, "missing_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Return the ``null_count`` for each ``column_name``, along with the table's ``row_count``."""
    return _count_per_column(
        df, {name: as_column(name).isNull() for name in df.columns}, "null_count"
    )


def unpivot_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into ``column_name`` and ``value`` (as a double), dropping nulls and NaNs."""
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"), as_column(c).cast("double").alias("value")
        )
        for c in columns
    ]
    return df.select(F.inline(F.array(*pairs))).filter(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def numeric_summary(
    df: DataFrame, columns: Sequence[str], exact: bool = False
) -> DataFrame:
    """Return ``value_count``, ``min_value``, ``p25``, ``p75`` and ``max_value`` for each ``column_name``.

    Quartiles are never interpolated. Unless ``exact`` is set, they are approximated with a single-pass sketch.
    """
    values = unpivot_numeric_values(df, columns)
    if exact:
        values = rank_values(values, ["column_name"], "value")
        count = F.sum("frequency")
        p25 = discrete_quantile(0.25)
        p75 = discrete_quantile(0.75)
    else:
        quartiles = F.percentile_approx("value", [0.25, 0.75], QUANTILE_ACCURACY)
        count = F.count("*")
        p25 = quartiles[0]
        p75 = quartiles[1]
    summary = values.groupBy("column_name").agg(
        count.alias("value_count"),
        F.min("value").alias("min_value"),
        p25.alias("p25"),
        p75.alias("p75"),
        F.max("value").alias("max_value"),
    )
    return fill_missing_labels(summary, "column_name", columns, zero=["value_count"])


def _count_per_column(
    df: DataFrame, predicates: Mapping[str, Column], count_column: str
) -> DataFrame:
    counts = [
        F.struct(
            F.lit(name).alias("column_name"), F.count_if(predicate).alias(count_column)
        )
        for name, predicate in predicates.items()
    ]
    totals = df.agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
    return totals.select("row_count", F.inline("counts")).select(
        "column_name", "row_count", count_column
    )
