"""Warehouse build job: creates a database, five external tables over CSV folders and a denormalized wide table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelyard.concurrency import map_concurrently
from reelyard.sources import schemas
from reelyard.sources.catalog import (
    DEFAULT_DATABASE,
    ensure_database,
    require_table_absent,
    save_table,
)
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.warehouse.all_info import (
    ALL_INFO_TABLE,
    CREDIT_COLUMNS,
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    join_all_info,
)
from reelyard.warehouse.deliveries import register_external_datasets

_JOINED_COLUMNS = {
    "metadata": MOVIE_COLUMNS,
    "ratings": ("movieid", *RATING_COLUMNS),
    "credits": ("id", *CREDIT_COLUMNS),
}


def build_warehouse(
    spark: SparkSession,
    locations: Mapping[str, str],
    database: str = DEFAULT_DATABASE,
    format: str = "csv",
    text_compression: str = "gzip",
) -> DataFrame:
    """Register each dataset folder as an external table, write ``all_info`` and return the stored table.

    The database and the five external tables are created if they do not exist, and the database is set as current.
    If ``all_info`` already exists, the job fails before making any changes. Text output is compressed because it
    repeats a movie's credits for every rating. A movie's rows are adjacent, so the repeated values compress well.
    """
    require_table_absent(spark, f"{database}.{ALL_INFO_TABLE}")
    ensure_database(spark, database)
    numeric_datasets = [
        name
        for name, schema in schemas.DECLARED_SCHEMAS.items()
        if not schemas.has_string_fields(schema)
    ]
    tables = register_external_datasets(
        spark, locations, single_line=numeric_datasets, lossless=True
    )

    def materialize_join_input(name: str) -> DataFrame:
        return materialize(tables[name].select(*_JOINED_COLUMNS[name]), name)

    with scratch_scope():
        all_info = join_all_info(
            *map_concurrently(spark, materialize_join_input, _JOINED_COLUMNS)
        )
        return save_table(
            all_info, f"{database}.{ALL_INFO_TABLE}", format, text_compression
        )
