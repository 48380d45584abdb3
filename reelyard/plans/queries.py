"""Entry points that run the batch jobs on a folder of raw tables, using scratch space for inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.catalogue import history
from reelyard.plans import (
    catalogue_analysis,
    publishing,
    recommender_run,
    warehouse_build,
)
from reelyard.ratings import bursts
from reelyard.recommender.related import publish_related_titles
from reelyard.sources.catalog import scratch_database
from reelyard.sources.csv_files import export_csv_folders
from reelyard.sources.filesystem import SharedPath
from reelyard.sources.scratch import create_scratch_folder
from reelyard.sources.store import TableStore
from reelyard.sources.tables import read_datasets, read_table, table_path


def catalogue_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five datasets as CSV, analyse them, and return the row count of each output table."""
    input_dir = create_scratch_folder(spark, "inputs")
    export_csv_folders(spark, read_datasets(spark, data_dir), input_dir)
    snapshot = catalogue_analysis.analyse_catalogue(
        spark, input_dir, create_scratch_folder(spark, "analysis")
    )
    return catalogue_analysis.count_output_rows(snapshot)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five datasets as CSV, build the warehouse over them, and return the stored wide table."""
    locations = export_csv_folders(
        spark, read_datasets(spark, data_dir), create_scratch_folder(spark, "inputs")
    )
    with scratch_database(spark) as database:
        return warehouse_build.build_warehouse(spark, locations, database)


def recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ratings in the catalog, run the recommender on that table, and return its summary."""
    with scratch_database(spark) as database:
        table = f"{database}.ratings"
        spark.catalog.createTable(
            table,
            SharedPath(spark, table_path(data_dir, "ratings")).qualified(),
            "parquet",
        )
        snapshot = recommender_run.run_recommender(
            spark, table, create_scratch_folder(spark, "recommender")
        )
    return recommender_run.summarize_run(snapshot)


def files_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top 10 recommendations, computed from the delivered rating files."""
    lines = read_table(spark, data_dir, "csv_lines")
    with scratch_database(spark) as database:
        return publishing.recommend_from_lines(
            lines, create_scratch_folder(spark, "recommendations"), database
        )


def screen_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine suspect ratings, store the remaining usable ones for training, and return the burst report."""
    store = TableStore(spark, create_scratch_folder(spark, "screening"))
    return bursts.screen_ratings(store, read_table(spark, data_dir, "ratings")).read(
        bursts.BURSTS_TABLE
    )


def build_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue's version history and each rating's matching version, and return a per-version summary."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("movies_metadata", "metadata_updates", "ratings", "links")
    ]
    store = TableStore(spark, create_scratch_folder(spark, "history"))
    return history.summarize_versions(history.publish_history(store, *inputs))


def content_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each movie's ten most related titles by keywords, cast and crew."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("movies_metadata", "movie_keywords", "credits")
    ]
    return publish_related_titles(
        TableStore(spark, create_scratch_folder(spark, "related-titles")), *inputs
    )
