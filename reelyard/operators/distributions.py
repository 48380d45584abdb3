"""Histograms and kernel density estimates for distribution charts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column, is_finite
from reelyard.operators.profiling import unpivot_numeric_values
from reelyard.operators.quantiles import interpolated_quantile, rank_values
from reelyard.sources.scratch import materialize

NEGLIGIBLE_DENSITY = 1e-15

# A Gaussian kernel underflows to 0 in double precision at this many bandwidths from its centre.
_KERNEL_CUTOFF = 39


def automatic_bin_count(
    count: int, value_range: float, interquartile_range: float
) -> int:
    """Return the Freedman-Diaconis bin count, clamped between Sturges' rule and ``2 * sqrt(count)``."""
    fd_bins = (
        value_range * count ** (1 / 3) / (2 * interquartile_range)
        if interquartile_range
        else math.inf
    )
    return math.ceil(max(math.log2(count) + 1, min(fd_bins, 2 * math.sqrt(count))))


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int | str = "auto"
) -> DataFrame:
    """Compute equal-width histograms of the finite values in each column.

    Returns ``column_name``, ``bin`` (1-based), ``lo``, ``hi`` and ``count``. Bins span the minimum to the
    maximum and include their lower edge; the last also includes the maximum. Empty bins are included.
    A constant column has one bin, and a column without values has none.
    """
    if bins != "auto" and not (isinstance(bins, int) and bins > 0):
        raise ValueError(f"bins must be 'auto' or a positive integer, got {bins!r}")
    values = rank_values(
        unpivot_numeric_values(df, columns).filter(is_finite("value")),
        ["column_name"],
        "value",
    )
    column_stats = values.groupBy("column_name").agg(
        F.sum("frequency").alias("n"),
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("spread"),
        (interpolated_quantile(0.75) - interpolated_quantile(0.25)).alias("iqr"),
    )
    bin_specs = []
    for name, n, low, value_range, iqr in column_stats.collect():
        bin_count = (
            1
            if value_range == 0
            else automatic_bin_count(n, value_range, iqr) if bins == "auto" else bins
        )
        bin_specs.append(
            F.struct(F.lit(name), F.lit(low), F.lit(value_range), F.lit(bin_count))
        )
    bin_specs = F.array(*bin_specs).cast(
        "array<struct<column_name: string, low: double, spread: double, bins: int>>"
    )
    specs_df = df.sparkSession.range(1, numPartitions=1).select(F.inline(bin_specs))

    low = F.col("low")
    value_range = F.col("spread")
    bin_count = F.col("bins")
    raw_bin = F.floor(F.try_divide(bin_count * (F.col("value") - low), value_range)) + 1
    binned = values.join(F.broadcast(specs_df), "column_name").withColumn(
        "bin", F.least(raw_bin, bin_count).cast("int")
    )
    empty_bins = specs_df.withColumns(
        {"bin": F.explode(F.sequence(F.lit(1), bin_count)), "frequency": F.lit(0)}
    )
    return (
        empty_bins.unionByName(binned.select(empty_bins.columns))
        .groupBy(
            "column_name",
            "bin",
            (low + (F.col("bin") - 1) * value_range / bin_count).alias("lo"),
            (low + F.col("bin") * value_range / bin_count).alias("hi"),
        )
        .agg(F.sum("frequency").alias("count"))
    )


def histogram(df: DataFrame, column: str, bins: int | str = "auto") -> DataFrame:
    """Compute the histogram of one column, returning ``bin``, ``lo``, ``hi`` and ``count``."""
    return histograms(df, [column], bins).drop("column_name")


def estimate_density(
    df: DataFrame, column: str, num_points: int = 200, bandwidth: float | None = None
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a grid from the column's minimum to its maximum.

    Returns ``point`` (0-based), ``x`` and ``density``. The bandwidth defaults to Scott's rule. Each distinct
    value contributes only to grid points within the kernel cutoff. The result is empty if there are fewer
    than two distinct finite values.
    """
    if num_points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError("a density needs at least two points and a positive bandwidth")
    value = F.col("value")
    frequency = F.col("frequency")
    finite_df = df.select(as_column(column).cast("double").alias("value")).filter(
        is_finite(value)
    )
    values = materialize(
        finite_df.groupBy("value").agg(F.count("*").alias("frequency")), "values"
    )
    n, low, high, total = values.agg(
        F.sum(frequency), F.min(value), F.max(value), F.sum(value * frequency)
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], "point int, x double, density double"
        )
    if bandwidth is None:
        (sum_squares,) = values.agg(F.sum(frequency * (value - total / n) ** 2)).first()
        bandwidth = math.sqrt(sum_squares / (n - 1)) * n**-0.2

    step = (high - low) / (num_points - 1)
    centre = (value - low) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    first = F.floor(F.greatest(centre - radius, F.lit(0)))
    last = F.ceil(F.least(centre + radius, F.lit(num_points - 1)))
    x = low + F.col("point") * (high - low) / (num_points - 1)
    kernels = values.withColumn("point", F.explode(F.sequence(first, last))).select(
        "point",
        (frequency * F.exp(-(((x - value) / bandwidth) ** 2) / 2)).alias("mass"),
    )
    grid = df.sparkSession.range(num_points, numPartitions=1).select(
        F.col("id").alias("point"), F.lit(0.0).alias("mass")
    )
    estimate = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels.unionByName(grid)
        .groupBy("point")
        .agg(
            F.when(estimate < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(estimate)
            .alias("density")
        )
        .select(F.col("point").cast("int"), x.alias("x"), "density")
    )
