"""Readers for the raw tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Raw table name for each of the five datasets.
TABLE_BY_DATASET = {
    "ratings": "ratings",
    "metadata": "movies_metadata",
    "credits": "credits",
    "keywords": "movie_keywords",
    "links": "links",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw tables of all five datasets, keyed by dataset name."""
    return {
        dataset: read_table(spark, data_dir, table)
        for dataset, table in TABLE_BY_DATASET.items()
    }
