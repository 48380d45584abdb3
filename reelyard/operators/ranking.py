"""Top-N rankings and running totals that avoid shuffling a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName, as_column, quoted
from reelyard.operators.joins import join_null_safe
from reelyard.sources.scratch import materialize


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the columns, the standard tie-break order."""
    return [F.asc_nulls_last(quoted(name)) for name in columns]


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Each task keeps only its local top ``n``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only ``n`` rows per
    input partition. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= n)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    A plain window would sort each group in one task. Instead, groups are range-partitioned and summed per
    partition, and only the subtotals are combined. ``order_by`` must be unique within each group.
    """
    df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", F.spark_partition_id()
        ),
        "ranges",
    )
    weight = as_column(weight)
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "_chunk")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_chunk",
            (
                F.sum("_weight").over(group_window.orderBy("_chunk")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(
        df.withColumn("_local", F.sum(weight).over(running_window)),
        offsets,
        [*keys, "_chunk"],
    )
    return joined.withColumn("running_total", F.col("_offset") + F.col("_local")).drop(
        "_chunk", "_offset", "_local"
    )
