"""Queries that apply each cleaning step to the full raw catalogue in isolation, to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from reelyard.catalogue import cleaning, reports, statistics
from reelyard.catalogue.queries import cleaned_movies, raw_movies
from reelyard.operators import distributions, nested, rows

_ID_NAME_SCHEMA = StructType().add("id", IntegerType()).add("name", StringType())
_RUNTIME_BINS = 30


def box_office_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, original title, budget and revenue of each row."""
    columns = {
        "id": "id_ori",
        "original_title": "original_title",
        "budget": "budget",
        "revenue": "revenue",
    }
    return rows.project(raw_movies(spark, data_dir), columns)


def unblocked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose id is neither null nor blocked."""
    return rows.exclude_ids(raw_movies(spark, data_dir), cleaning.BLOCKED_IDS).select(
        "id", "imdb_id", "title"
    )


def movies_with_all_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have genres, production companies and production countries."""
    complete_df = rows.require_columns(
        raw_movies(spark, data_dir), cleaning.UNKNOWN_PLACEHOLDERS
    )
    return complete_df.select("id", *cleaning.UNKNOWN_PLACEHOLDERS)


def dated_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with positive revenue and a non-empty release date string."""
    filtered_df = rows.filter_rows(
        raw_movies(spark, data_dir), "revenue > 0 AND release_date != ''"
    )
    return filtered_df.select("id", "title", "release_date", "revenue")


def lists_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three required list columns, filling empty lists with an Unknown placeholder."""
    filled_df = rows.fill_empty_lists(
        raw_movies(spark, data_dir), cleaning.UNKNOWN_PLACEHOLDERS
    )
    return filled_df.select("id", *cleaning.UNKNOWN_PLACEHOLDERS)


def typed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast budget, revenue and popularity to numeric types."""
    return rows.coerce_types(
        raw_movies(spark, data_dir), cleaning.NUMERIC_TYPES
    ).select("id", *cleaning.NUMERIC_TYPES)


def renamed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the movie's id and poster columns to avoid collisions with the collection's columns."""
    return rows.rename_columns(raw_movies(spark, data_dir), cleaning.RENAMED_COLUMNS)


def movie_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit or loss for each row."""
    return reports.with_profit(typed_figures(spark, data_dir)).drop("popularity")


def complete_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns, dropping rows with a missing value in any of them."""
    typed_df = rows.coerce_types(raw_movies(spark, data_dir), cleaning.NUMERIC_TYPES)
    return rows.complete_cases(typed_df, statistics.NUMERIC_COLUMNS)


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year of each row, or null if its release date is invalid."""
    return reports.with_release_year(raw_movies(spark, data_dir)).select(
        "id", "release_date", "release_year"
    )


def filled_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year of each row, or 0 if its release date is invalid."""
    return rows.fill_missing(release_years(spark, data_dir), {"release_year": 0})


def surviving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw catalogue to one row per movie."""
    return cleaning.deduplicate_movies(raw_movies(spark, data_dir))


def runtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of the cleaned runtimes."""
    return distributions.histogram(
        cleaned_movies(spark, data_dir, "runtime"), "runtime", _RUNTIME_BINS
    )


def collection_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable collection into one row per key-value pair."""
    return _parse_collections(spark, data_dir).select(
        "id", F.explode("collection").alias("map_key", "map_value")
    )


def collection_key_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys across all collections."""
    return nested.distinct_map_keys(_parse_collections(spark, data_dir), "collection")


def genre_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first entry of each genre list, or nulls if the list is malformed."""
    parsed_df = nested.parse_json_array(
        raw_movies(spark, data_dir), "genres", _ID_NAME_SCHEMA, "entries"
    )
    entry_count = F.array_size("entries").alias("entry_count")
    first_entry = F.get("entries", 0)
    return parsed_df.select(
        "id",
        entry_count,
        first_entry["id"].alias("first_id"),
        first_entry["name"].alias("first_name"),
    )


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and zero-based index of each production company entry."""
    names_df = nested.extract_field(
        _parse_companies(spark, data_dir), "entries", "name", "names"
    )
    return names_df.select("id", F.posexplode("names").alias("entry_index", "name"))


def joined_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each row's production company names into a single string."""
    return nested.join_names(
        _parse_companies(spark, data_dir), "entries", "companies"
    ).select("id", "companies")


def country_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the production countries into one row per entry."""
    raw_df = raw_movies(spark, data_dir)
    parsed_df = nested.parse_json_array(
        raw_df, "production_countries", ["iso_3166_1", "name"], "entries"
    )
    return nested.explode_entities(parsed_df, "entries", ["id"])


def _parse_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.parse_json_map(
        raw_movies(spark, data_dir), "belongs_to_collection", "collection"
    )


def _parse_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.parse_json_array(
        raw_movies(spark, data_dir), "production_companies", _ID_NAME_SCHEMA, "entries"
    )
