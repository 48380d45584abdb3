"""Distributions and correlations of the cleaned catalogue's numeric columns."""

from pyspark.sql import DataFrame

from reelyard.catalogue.reports import with_profit
from reelyard.operators import correlation, distributions, profiling

NUMERIC_COLUMNS = (
    "budget",
    "popularity",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
)
CHART_COLUMNS = ("runtime", "revenue", "vote_average", "vote_count")
MEASURE_COLUMNS = (*NUMERIC_COLUMNS, "profit_loss")


def numeric_summary(movies: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the count, min, max and quartiles of each numeric column."""
    return profiling.numeric_summary(movies, NUMERIC_COLUMNS, exact)


def histograms(movies: DataFrame) -> DataFrame:
    """Count movies per histogram bin for runtime, revenue, vote average and vote count."""
    return distributions.histograms(movies, CHART_COLUMNS).withColumnRenamed(
        "count", "movie_count"
    )


def runtime_density(movies: DataFrame) -> DataFrame:
    """Estimate the probability density of movie runtimes."""
    return distributions.estimate_density(movies, "runtime")


def correlation_matrix(movies: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and profit, excluding movies missing any of them."""
    return correlation.correlation_matrix(
        with_profit(movies), MEASURE_COLUMNS
    ).withColumnRenamed("row_count", "movie_count")
