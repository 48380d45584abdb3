"""Counts, top-N rankings and box-office metrics for the cleaned catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import null_unless
from reelyard.functions.nested_text import (
    extract_distinct_names,
    concat_names,
    parse_entries,
)
from reelyard.functions.text_values import to_date
from reelyard.operators.nested import explode_entities
from reelyard.operators.quantiles import interpolated_quantile, rank_values
from reelyard.operators.ranking import ascending, top_rows
from reelyard.operators.rows import fill_missing, project, require_columns
from reelyard.sources.scratch import materialize


def with_profit(movies: DataFrame) -> DataFrame:
    """Add ``profit_loss`` as revenue minus budget, treating nulls as 0. The result is null only on 64-bit overflow."""
    return movies.withColumn(
        "profit_loss", F.try_subtract(_null_to_zero("revenue"), _null_to_zero("budget"))
    )


def with_release_year(movies: DataFrame, column: str = "release_date") -> DataFrame:
    """Add ``release_year``, which is null unless ``column`` contains a valid ``yyyy-MM-dd`` date."""
    return movies.withColumn("release_year", F.year(to_date(column)))


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Count movies per ``release_year``, sorted by year. Null dates are excluded and invalid dates map to year 0."""
    dated_movies = movies.transform(require_columns, ["release_date"]).transform(
        with_release_year
    )
    by_year = fill_missing(dated_movies, {"release_year": 0}).groupBy("release_year")
    return by_year.agg(F.count("*").alias("movie_count")).orderBy("release_year")


def count_weighted_genres(movies: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return an unsorted ``movie_count`` per ``genre``, where each list entry contributes its row's ``weight``."""
    return _count_entries(
        movies, "genres", parse_entries("genres", ["name"]), {"name": "genre"}, weight
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count list entries per ``genre``, in descending order. Unnamed entries are grouped under a null genre."""
    return count_weighted_genres(movies).orderBy(_movie_count_desc_order("genre"))


def movies_per_country(movies: DataFrame) -> DataFrame:
    """Count list entries per country code and name, in descending order. Lists with no country names are ignored."""
    countries = parse_entries("production_countries", ["iso_3166_1", "name"])
    named_countries = null_unless(
        countries, lambda entries: concat_names(entries) != ""
    )
    field_aliases = {"iso_3166_1": "country_code", "name": "country_name"}
    return _count_entries(
        movies, "production_countries", named_countries, field_aliases
    ).orderBy(_movie_count_desc_order(*field_aliases.values()))


def movies_per_collection(movies: DataFrame) -> DataFrame:
    """Count movies per collection ``name``, in descending order. Collections with the same name are combined."""
    counts = movies.groupBy("name").agg(F.count("name").alias("movie_count"))
    return counts.filter(F.col("movie_count") > 0).orderBy(
        _movie_count_desc_order("name")
    )


def top_countries(movies: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` production countries by movie count."""
    return top_rows(
        movies_per_country(movies),
        _movie_count_desc_order("country_code", "country_name"),
        n,
    )


def top_collections(movies: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` collections by movie count."""
    return top_rows(movies_per_collection(movies), _movie_count_desc_order("name"), n)


def top_voted(movies: DataFrame, n: int = 21) -> DataFrame:
    """Return the top ``n`` movies by vote count."""
    return _get_top_movies(
        movies, F.desc_nulls_last("vote_count"), ["vote_count", "vote_average"], n
    )


def top_budget(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies by budget, with their revenue."""
    return _get_top_movies(
        movies, F.desc_nulls_last("budget"), ["budget", "revenue"], n
    )


def top_revenue(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies by revenue, with their budget."""
    return _get_top_movies(
        movies, F.desc_nulls_last("revenue"), ["revenue", "budget"], n
    )


def top_flops(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` movies with the largest losses. Revenue must be positive, because 0 means unknown."""
    flops = with_profit(movies.filter(_is_flop()))
    return _get_top_movies(
        flops, F.asc("profit_loss"), ["revenue", "budget", "profit_loss"], n
    )


def aggregate_company_profits(movies: DataFrame) -> DataFrame:
    """Aggregate budget, revenue, profit and flop count per production ``company``.

    A movie is attributed in full to each of its companies.
    """
    return (
        movies.select(
            "budget",
            "revenue",
            F.explode(extract_distinct_names("production_companies")).alias("company"),
        )
        .groupBy("company")
        .agg(
            F.count("*").alias("movie_count"),
            F.try_sum(_null_to_zero("budget")).alias("total_budget"),
            F.try_sum(_null_to_zero("revenue")).alias("total_revenue"),
            F.try_subtract(
                F.try_sum(_null_to_zero("revenue")), F.try_sum(_null_to_zero("budget"))
            ).alias("profit_loss"),
            F.count_if(_is_flop()).alias("flop_count"),
        )
    )


def aggregate_box_office_by_genre_decade(movies: DataFrame) -> DataFrame:
    """Return total revenue, median profit and the top-grossing movie per ``genre`` and ``decade``.

    Only movies with positive revenue are included.
    """
    group_keys = ["genre", "decade"]
    revenue_df = (
        movies.filter(F.col("revenue") > 0)
        .transform(with_release_year)
        .transform(with_profit)
    )
    revenue_df = revenue_df.filter(F.col("release_year").isNotNull()).select(
        F.explode(extract_distinct_names("genres")).alias("genre"),
        (F.col("release_year") - F.col("release_year") % 10).alias("decade"),
        "id_ori",
        "revenue",
        "profit_loss",
    )
    revenue_df = materialize(revenue_df, "earners")
    totals = revenue_df.groupBy(group_keys).agg(
        F.count("*").alias("movie_count"),
        F.try_sum("revenue").alias("total_revenue"),
        F.min(F.struct(-F.col("revenue"), "id_ori"))["id_ori"].alias("top_id"),
    )
    medians = rank_values(revenue_df, group_keys, "profit_loss").groupBy(group_keys)
    medians = medians.agg(interpolated_quantile(0.5).alias("median_profit"))
    return totals.join(medians, group_keys, "left").select(
        *group_keys, "movie_count", "total_revenue", "median_profit", "top_id"
    )


def _count_entries(
    movies: DataFrame,
    column: str,
    entries: Column,
    field_aliases: dict[str, str],
    weight: Column | int = 1,
) -> DataFrame:
    """Count list entries by the given fields. Many movies share a list, so pre-aggregate to parse each one once."""
    list_counts = movies.groupBy(column).agg(F.sum(F.lit(weight)).alias("movies"))
    exploded = project(
        explode_entities(list_counts, entries, ["movies"]),
        field_aliases | {"movies": "movies"},
    )
    return exploded.groupBy(*field_aliases.values()).agg(
        F.sum("movies").alias("movie_count")
    )


def _get_top_movies(
    movies: DataFrame, sort_order: Column, metric_columns: Sequence[str], n: int
) -> DataFrame:
    columns = ["id_ori", "original_title", *metric_columns]
    return top_rows(movies.select(columns), [sort_order, *ascending(columns)], n)


def _movie_count_desc_order(*tiebreakers: str) -> list[Column]:
    return [F.desc("movie_count"), *ascending(tiebreakers)]


def _is_flop() -> Column:
    return (F.col("revenue") > 0) & (F.col("revenue") < F.col("budget"))


def _null_to_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))
