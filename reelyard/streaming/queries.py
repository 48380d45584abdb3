"""Streaming queries over a data directory. Each replays a raw table in micro-batches and returns the stored result."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.ratings.queries import read_raw_ratings
from reelyard.ratings.selection import select_training_columns
from reelyard.recommender.splitting import USER_MOVIE_KEYS, holdout_split, with_split
from reelyard.sources.catalog import scratch_database
from reelyard.sources.scratch import create_scratch_folder
from reelyard.sources.store import scratch_store
from reelyard.sources.tables import read_table
from reelyard.streaming import catalogue_views, ingest, rating_views
from reelyard.streaming.runner import replay_as_stream
from reelyard.warehouse.all_info import ALL_INFO_TABLE, totals_per_movie
from reelyard.warehouse.queries import load_all_info_inputs, restore_delivery_folders


def stream_load_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered rating files into a table, half per micro-batch, and return control totals per file."""
    folder = restore_delivery_folders(spark, data_dir, "ratings")["ratings"]
    num_files = len(spark.read.text(folder, recursiveFileLookup=True).inputFiles())
    ratings_stream = ingest.watch_rating_files(
        spark, folder, files_per_batch=max(math.ceil(num_files / 2), 1)
    )
    with scratch_database(spark) as database:
        table = f"{database}.ratings"
        ingest.load_into_table(
            ratings_stream, table, create_scratch_folder(spark, "progress")
        ).awaitTermination()
    return ingest.totals_per_file(spark.table(table))


def stream_validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ratings, quarantine invalid rows, and return the clean table, partitioned by 30-day period."""
    store = scratch_store(spark, "validation")
    ingest.validate_ratings(
        replay_as_stream(read_raw_ratings(spark, data_dir)), store, period_days=30
    ).awaitTermination()
    return store.read(ingest.CLEAN_RATINGS_TABLE)


def stream_all_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table incrementally from the ratings, and return its control totals per movie."""
    metadata, ratings, credits = load_all_info_inputs(spark, data_dir)
    store = scratch_store(spark, "warehouse")
    ingest.extend_all_info(
        replay_as_stream(ratings), metadata, credits, store
    ).awaitTermination()
    totals_df = totals_per_movie(store.read(ALL_INFO_TABLE))
    return totals_df.select(
        "id", "row_count", "rated_rows", "mean_rating", "last_timestamp", "credit_chars"
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie."""
    store = scratch_store(spark, "opinions")
    rating_views.track_latest_ratings(
        replay_as_stream(read_raw_ratings(spark, data_dir)), store
    ).awaitTermination()
    return store.read(rating_views.LATEST_RATINGS_TABLE)


def stream_weekly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated movies of each week."""
    store = scratch_store(spark, "leaderboards")
    rating_views.track_weekly_top_movies(
        replay_as_stream(read_raw_ratings(spark, data_dir)), store
    ).awaitTermination()
    return store.read(rating_views.WEEKLY_TOP_MOVIES_TABLE)


def stream_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre in the metadata updates, using the latest record for each id."""
    store = scratch_store(spark, "genres")
    updates_stream = replay_as_stream(read_table(spark, data_dir, "metadata_updates"))
    catalogue_views.track_genre_counts(updates_stream, store).awaitTermination()
    return store.read(catalogue_views.GENRE_COUNTS_TABLE)
