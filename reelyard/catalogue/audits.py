"""Data quality checks for assessing the raw inputs before cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.catalogue.cleaning import (
    MOVIE_DEDUP_KEYS,
    UNKNOWN_PLACEHOLDERS,
    filter_valid_movies,
)
from reelyard.functions.nested_text import extract_names, parse_object
from reelyard.functions.text_values import is_number, to_date
from reelyard.operators import duplicates, profiling
from reelyard.operators.combining import union_with_labels
from reelyard.operators.components import cluster_by_shared_keys
from reelyard.sources.scratch import materialize
from reelyard.sources.tables import TABLE_BY_DATASET

# Display name of each dataset in the table inventory.
INVENTORY_NAMES = {
    "credits": "Credits.csv",
    "keywords": "Keywords.csv",
    "links": "links.csv",
    "metadata": "Movies_metadata.csv",
    "ratings": "Ratings.csv",
}


def build_table_inventory(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each raw dataset."""
    return profiling.table_inventory(
        {label: datasets[name] for name, label in INVENTORY_NAMES.items()}
    )


def count_missing_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values per table and column. Only the catalogue is filtered to valid rows first."""
    return _count_rows_and_missing_values(datasets).drop("row_count")


def compute_inventory_and_missing_counts(
    datasets: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Compute both audits together for inputs that are expensive to read. Only the catalogue is rescanned."""
    counts = materialize(_count_rows_and_missing_values(datasets), "counts")

    def get_table_shape(name: str) -> DataFrame:
        if name == "metadata":
            row_count_df = datasets[name].agg(F.count("*"))
        else:
            row_count_df = counts.filter(
                F.col("table_name") == TABLE_BY_DATASET[name]
            ).agg(F.max("row_count"))
        return row_count_df.toDF("row_count").withColumn(
            "column_count", F.lit(len(datasets[name].columns))
        )

    inventory = union_with_labels(
        {label: get_table_shape(name) for name, label in INVENTORY_NAMES.items()},
        "file_name",
    )
    return inventory, counts.drop("row_count")


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Find movies with more than one valid row."""
    return duplicates.find_duplicate_groups(filter_valid_movies(raw), MOVIE_DEDUP_KEYS)


def duplicate_row_total(raw: DataFrame) -> DataFrame:
    """Count the duplicate groups among valid movies and the total rows in those groups."""
    return duplicates.count_duplicate_rows(filter_valid_movies(raw), MOVIE_DEDUP_KEYS)


def find_duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Cluster ids into connected components linked by a shared IMDb id or a shared title and release date.

    Titles are trimmed and lowercased before comparison.
    """
    normalized_title = F.nullif(F.lower(F.trim("title")), F.lit(""))
    identifiers = F.array(
        F.when(F.col("imdb_id") > 0, F.col("imdb_id").cast("string")),
        F.concat(to_date("release_date").cast("string"), F.lit(" "), normalized_title),
    )
    match_keys = raw.filter(F.col("id").isNotNull()).select(
        "id", F.explode(identifiers).alias("identifier")
    )
    return cluster_by_shared_keys(match_keys, "id", "identifier")


def find_unparsable_values(raw: DataFrame) -> DataFrame:
    """Return the distinct values that would become null when cast or parsed, with their column and row count."""
    column_name = F.col("column_name")
    raw_value = F.col("raw_value")
    columns = [
        "budget",
        "popularity",
        "release_date",
        "belongs_to_collection",
        *UNKNOWN_PLACEHOLDERS,
    ]
    is_unparsable = (
        F.when(column_name.isin("budget", "popularity"), ~is_number(raw_value))
        .when(column_name == "release_date", to_date(raw_value).isNull())
        .when(column_name == "belongs_to_collection", parse_object(raw_value).isNull())
        .otherwise(extract_names(raw_value).isNull())
    )
    unparsable_df = raw.unpivot([], columns, "column_name", "raw_value").filter(
        raw_value.isNotNull() & is_unparsable
    )
    return unparsable_df.groupBy(column_name, raw_value).agg(
        F.count("*").alias("row_count")
    )


def _count_rows_and_missing_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    inputs = {**datasets, "metadata": filter_valid_movies(datasets["metadata"])}
    counts = {
        TABLE_BY_DATASET[name]: profiling.row_and_missing_counts(df)
        for name, df in inputs.items()
    }
    return union_with_labels(counts, "table_name")
