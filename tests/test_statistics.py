"""Check quantiles, profiles, distributions and correlations against NumPy."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelyard.operators import correlation, distributions, profiling
from reelyard.operators.frequent import find_frequent_values
from reelyard.operators.quantiles import (
    discrete_quantile,
    interpolated_quantile,
    rank_values,
)
from reelyard.operators.ranking import with_running_total
from tests.helpers import INF, NAN, assert_same_rows, collect_rows, table


def make_numbers_df(spark, values):
    return table(spark, "x double", zip(values))


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    df = spark.range(300).withColumn("group", F.when(F.col("id") < 200, "a"))
    totals = with_running_total(df, ["group"], [F.desc("id")], F.lit(1)).select(
        "id", "running_total", "group_total"
    )
    assert_same_rows(
        totals,
        [(i, 200 - i, 200) if i < 200 else (i, 300 - i, 100) for i in range(300)],
    )


def test_quantiles_match_numpy_for_skewed_groups(spark, either_size):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.normal(size=3000).round(2),
        "pair": np.array([1.0, 2.0]),
        None: np.array([5.0]),
    }
    df = table(
        spark,
        "g string, x double",
        [(g, x) for g, values in groups.items() for x in [*values, None]],
    )
    quantiles = (
        rank_values(df, ["g"], "x")
        .groupBy("g")
        .agg(discrete_quantile(0.25), interpolated_quantile(0.5))
    )
    expected = [
        (g, np.quantile(v, 0.25, method="inverted_cdf"), np.median(v))
        for g, v in groups.items()
    ]
    assert_same_rows(quantiles, expected)


@pytest.mark.parametrize("exact", [True, False])
def test_summary_quartiles_are_not_interpolated(spark, exact):
    df = table(
        spark,
        "x double, empty int",
        [(x, None) for x in (4.0, 1.0, NAN, 3.0, None, 2.0)],
    )
    expected = [("x", 4, 1.0, 1.0, 3.0, 4.0), ("empty", 0, None, None, None, None)]
    assert_same_rows(profiling.numeric_summary(df, df.columns, exact), expected)


def test_approximate_quartiles_are_within_rank_error(spark):
    n = 400_000
    summary = profiling.numeric_summary(
        spark.range(n).select((F.col("id") * 7919 % n + 1).alias("x")), ["x"]
    ).first()
    assert (
        abs(summary.p25 - n / 4) <= n / 10_000 + 1
        and abs(summary.p75 - 3 * n / 4) <= n / 10_000 + 1
    )


def test_missing_counts_by_type(spark):
    rows = [
        (None, None, None, None, None),
        (NAN, " nAn", date.min, True, datetime.min),
        (1.0, "", None, True, None),
    ]
    df = table(
        spark,
        "number double, text string, day date, flag boolean, at timestamp_ntz",
        rows,
    )
    assert_same_rows(
        profiling.missing_counts(df), [("number", 2), ("text", 2), ("day", 2)]
    )


@pytest.mark.parametrize("bins", ["auto", 7])
def test_histogram_matches_numpy(spark, bins):
    values = np.random.default_rng(2).lognormal(size=2000)
    counts, edges = np.histogram(values, bins)
    expected = [
        (i + 1, edges[i], edges[i + 1], int(count)) for i, count in enumerate(counts)
    ]
    assert_same_rows(
        distributions.histogram(
            make_numbers_df(spark, [*values, NAN, INF, None]), "x", bins
        ),
        expected,
    )


def test_histogram_handles_constant_and_all_null_columns(spark):
    assert collect_rows(
        distributions.histogram(make_numbers_df(spark, [3.0, 3.0]), "x")
    ) == [(1, 3.0, 3.0, 2)]
    assert (
        collect_rows(distributions.histogram(make_numbers_df(spark, [None]), "x")) == []
    )


@pytest.mark.parametrize("bandwidth", [None, 0.05])
def test_density_matches_exact_gaussian_kde(spark, bandwidth):
    values = np.append(np.random.default_rng(3).normal(size=500).round(1), 400.0)
    h = bandwidth or values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    density = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(axis=1) / (
        h * math.sqrt(2 * math.pi)
    )
    actual = distributions.estimate_density(
        make_numbers_df(spark, [*values, NAN, None]), "x", bandwidth=bandwidth
    )
    assert_same_rows(
        actual, zip(range(200), grid, np.where(density < 1e-15, 0.0, density))
    )


@pytest.mark.parametrize("values", [[], [1.0], [2.0, 2.0]])
def test_density_requires_two_distinct_values(spark, values):
    assert (
        collect_rows(
            distributions.estimate_density(make_numbers_df(spark, values), "x")
        )
        == []
    )


def test_correlations_drop_incomplete_rows_and_are_null_for_constants(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 1.0, 0.1),
        (4.0, 7.0, 0.1),
        (9.0, -50.0, None),
        (NAN, 3.0, 0.1),
    ]
    df = table(spark, "a double, b double, c double", rows).repartition(3)
    matrix = {
        (a, b): (corr, n)
        for a, b, corr, n in collect_rows(
            correlation.correlation_matrix(df, df.columns)
        )
    }
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == (pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]), 3)
    )
    assert matrix["a", "a"] == (1.0, 3)
    assert matrix["a", "c"] == matrix["c", "c"] == (None, 3)
    assert {
        row[2:]
        for row in collect_rows(correlation.correlation_matrix(df.limit(0), df.columns))
    } == {(None, 0)}


def test_correlation_from_moments_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 20, 500) + 1e9
    y = rng.normal(x - 1e9, 5)
    moments_df = (
        table(spark, "x double, y double", zip(x, y))
        .groupBy("x")
        .agg(*correlation.sample_moments("y"))
    )
    assert_same_rows(
        correlation.correlate_with_samples(moments_df, ["x"]),
        [("x", 500, np.corrcoef(x, y)[0, 1])],
    )


def test_frequent_value_estimates_are_within_error_bound(spark):
    n = 300_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, -(F.col("id") % 5))
        .otherwise(F.col("id"))
        .alias("v")
    )
    estimates, total = find_frequent_values(df, "v", 5)
    assert total == n and set(estimates) == {0, -1, -2, -3, -4}
    assert all(abs(estimate - n / 15) <= 0.00022 * n for estimate in estimates.values())
