"""Pearson correlations. Undefined coefficients are returned as null, never as an error or NaN."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column, nan_to_null
from reelyard.operators.rows import complete_cases
from reelyard.sources.scratch import materialize


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``corr`` and ``row_count`` for each ordered pair of columns.

    Rows with a null or NaN in any of the columns are excluded from every pair. All pairs are computed in one pass.
    """
    indices = range(len(columns))
    pairs = combinations_with_replacement(indices, 2)
    values = [as_column(name).cast("double") for name in columns]
    moments = complete_cases(df, columns).agg(
        F.count("*").alias("row_count"),
        *[(F.min(values[i]) < F.max(values[i])).alias(f"varies_{i}") for i in indices],
        *[F.covar_pop(values[i], values[j]).alias(f"cov_{i}_{j}") for i, j in pairs],
    )
    matrix = moments.select(
        "row_count",
        F.array(
            *[F.when(F.col(f"varies_{i}"), F.col(f"cov_{i}_{i}")) for i in indices]
        ).alias("variances"),
        F.array(
            *[
                F.array(*[f"cov_{min(i, j)}_{max(i, j)}" for j in indices])
                for i in indices
            ]
        ).alias("rows"),
    )
    cells = matrix.select("*", F.posexplode("rows").alias("i", "row"))
    cells = cells.select("*", F.posexplode("row").alias("j", "cov"))
    names = F.lit(list(columns))
    variances = F.col("variances")
    i = F.col("i")
    j = F.col("j")
    corr = _correlation_coefficient(F.col("cov"), variances[i], variances[j])
    return cells.select(
        names[i].alias("col_a"),
        names[j].alias("col_b"),
        corr.alias("corr"),
        "row_count",
    )


def sample_moments(value: str) -> list[Column]:
    """Return the per-group aggregate expressions required by :func:`correlate_with_samples`."""
    value = as_column(value).cast("double")
    return [
        F.count(value).alias("sample_size"),
        F.sum(value).alias("sample_sum"),
        F.sum(value * value).alias("sample_squares"),
        F.min(value).alias("sample_min"),
        F.max(value).alias("sample_max"),
    ]


def pooled_moments() -> list[Column]:
    """Return aggregate expressions that merge the :func:`sample_moments` of several groups."""
    sums = [
        F.sum(name).alias(name)
        for name in ("sample_size", "sample_sum", "sample_squares")
    ]
    return [
        *sums,
        F.min("sample_min").alias("sample_min"),
        F.max("sample_max").alias("sample_max"),
    ]


def correlate_with_samples(
    group_stats: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Correlate group-level measures with each group's sample values, using only summary statistics.

    Each input row holds a group's measures and its :func:`sample_moments`. The result (``measure``,
    ``pair_count`` and ``corr``) is equivalent to joining the measures to every individual value. Nulls and
    NaNs are skipped per measure. Deviations are summed in a second pass for numerical stability.
    """
    cleaned_measures = {
        name: nan_to_null(as_column(name).cast("double")) for name in measures
    }
    group_stats = materialize(group_stats.withColumns(cleaned_measures), "samples")
    moment_columns = [
        name for name in group_stats.columns if name.startswith("sample_")
    ]
    pairs = group_stats.unpivot(moment_columns, list(measures), "measure", "x").filter(
        F.col("x").isNotNull()
    )

    size = F.col("sample_size")
    x = F.col("x")
    y = F.col("sample_sum") / F.col("sample_size")
    means = pairs.groupBy("measure").agg(
        (F.sum(size * x) / F.sum(size)).alias("mean_x"),
        (F.sum(size * y) / F.sum(size)).alias("mean_y"),
    )
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    sum_squares_within = F.col("sample_squares") - size * y * y
    corr = _correlation_coefficient(
        F.sum(size * dx * dy),
        F.when(F.min(x) < F.max(x), F.sum(size * dx * dx)),
        F.when(
            F.min("sample_min") < F.max("sample_max"),
            F.sum(size * dy * dy + sum_squares_within),
        ),
    )
    pairs_with_means = pairs.join(F.broadcast(means), "measure")
    return pairs_with_means.groupBy("measure").agg(
        F.sum(size).alias("pair_count"), corr.alias("corr")
    )


def _correlation_coefficient(
    covariance: Column, variance_a: Column, variance_b: Column
) -> Column:
    corr = nan_to_null(F.try_divide(covariance, F.sqrt(variance_a * variance_b)))
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
