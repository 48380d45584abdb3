"""Predefined warehouse queries. Each takes a session and a data directory and returns a DataFrame.

Queries on delivered files restore them from the ``csv_lines`` table. Files, databases and tables are
created in scratch space, and the session's current database is left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.ratings.selection import load_ratings
from reelyard.sources import schemas
from reelyard.sources.catalog import (
    register_external_table,
    save_table,
    scratch_database,
)
from reelyard.sources.csv_files import read_csv, restore_files
from reelyard.sources.csv_records import assemble_records
from reelyard.sources.scratch import create_scratch_folder
from reelyard.sources.store import scratch_store
from reelyard.sources.tables import read_datasets, read_table
from reelyard.warehouse import all_info, deliveries, integrity


def restore_delivery_folders(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, str]:
    """Restore the delivered files of the given datasets and return each dataset's folder."""
    folder = f"{create_scratch_folder(spark, 'delivery')}/files"
    return restore_files(read_table(spark, data_dir, "csv_lines"), folder, datasets)


def load_all_info_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the raw catalogue, ratings and credits tables."""
    return [
        read_table(spark, data_dir, name)
        for name in ("movies_metadata", "ratings", "credits")
    ]


def read_metadata_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered catalogue files with the declared 24-column schema."""
    return read_csv(
        spark,
        restore_delivery_folders(spark, data_dir, "metadata")["metadata"],
        schemas.METADATA,
    )


def read_credits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered credits files, taking column names from the header and inferring types."""
    return read_csv(
        spark, restore_delivery_folders(spark, data_dir, "credits")["credits"]
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the delivered files."""
    return deliveries.infer_schemas(
        assemble_records(read_table(spark, data_dir, "csv_lines"))
    )


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five delivered folders as external tables and count their rows and nulls."""
    locations = restore_delivery_folders(spark, data_dir, *schemas.DECLARED_SCHEMAS)
    with scratch_database(spark):
        return deliveries.count_column_nulls(
            deliveries.register_external_datasets(spark, locations)
        )


def load_ratings_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the delivered rating files as an unquoted text table and read the rows that have a rating."""
    location = restore_delivery_folders(spark, data_dir, "ratings")["ratings"]
    with scratch_database(spark):
        register_external_table(
            spark, "delivered_ratings", schemas.RATINGS, location, quoted=False
        )
        return load_ratings(spark, "delivered_ratings")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's valid records and return the quarantined ones with their source file and reason."""
    store = scratch_store(spark, "delivery")
    deliveries.load_delivery(
        store, assemble_records(read_table(spark, data_dir, "csv_lines"))
    )
    return store.read(deliveries.QUARANTINE)


def save_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw catalogue as a managed CSV table and read it back."""
    with scratch_database(spark) as database:
        return save_table(
            read_table(spark, data_dir, "movies_metadata"), f"{database}.metadata"
        )


def all_info_by_equal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table by joining each rating's movie id directly to the catalogue id."""
    return all_info.join_all_info(*load_all_info_inputs(spark, data_dir))


def all_info_via_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table by mapping each rating's movie id through the ``links`` bridge table."""
    return all_info.join_all_info(
        *load_all_info_inputs(spark, data_dir), read_table(spark, data_dir, "links")
    )


def refresh_all_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide table, apply the metadata updates to it, and return per-movie aggregates."""
    metadata, ratings, credits = load_all_info_inputs(spark, data_dir)
    store = scratch_store(spark, "warehouse")
    all_info.store_all_info(store, metadata, ratings, credits)
    all_info.refresh_all_info(
        store, read_table(spark, data_dir, "metadata_updates"), ratings, credits
    )
    totals = all_info.totals_per_movie(store.read(all_info.ALL_INFO_TABLE))
    return totals.select(
        "id", "row_count", "max_budget", "max_revenue", "max_popularity", "mean_rating"
    )


def id_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the referential integrity of each table's foreign keys."""
    return integrity.check_referential_integrity(read_datasets(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose ratings are dropped or duplicated by the wide table's joins."""
    return integrity.audit_join_fanout(*load_all_info_inputs(spark, data_dir))
