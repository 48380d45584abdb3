"""Streaming ingestion of ratings into the warehouse."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelyard.operators.combining import union_all
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import fits_broadcast
from reelyard.ratings.selection import is_usable, rejection_reason
from reelyard.sources import schemas
from reelyard.sources.csv_files import source_file_name, typed_records
from reelyard.sources.scratch import materialize_partitions
from reelyard.sources.store import Draft, TableStore
from reelyard.streaming.runner import create_checkpointed_writer, stream_into_store
from reelyard.warehouse.all_info import ALL_INFO_TABLE, join_all_info
from reelyard.warehouse.deliveries import QUARANTINE

CLEAN_RATINGS_TABLE = "clean_ratings"

_SECONDS_PER_DAY = 86_400

# Period numbers wrap at this value, so outlier timestamps cannot create unbounded partitions in the clean table.
_PERIODS = 2**14

# A period is current if it holds at least this fraction of a batch. Votes in other periods are treated as late.
_CURRENT_PERIOD_FRACTION = 0.01


def watch_rating_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream typed rows from the CSV files that land in a directory, each with its ``file_name``.

    Every non-empty line after the header is a row. Files are read as text because Spark's CSV reader would also drop
    whitespace-only lines. A stream has no line numbers, so headers are detected by a change of source file instead.
    """

    def flag_split_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            split_hashes = np.concatenate([previous_hash, batch.to_numpy()])
            previous_hash = split_hashes[-1:]
            yield pa.array(split_hashes[1:] != split_hashes[:-1])

    lines_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    is_split_start = F.arrow_udf(flag_split_starts, "boolean").asNondeterministic()
    split_key = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    is_header = is_split_start(F.xxhash64(*split_key)) & (split_key[1] == 0)
    records_df = lines_df.withColumns(
        {"record": F.col("value"), "file_name": source_file_name(), "skip": is_header}
    )
    return typed_records(
        records_df.filter("NOT skip AND record != ''"),
        schemas.RATINGS,
        ["file_name"],
        quoted=False,
    )


def load_into_table(
    stream: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a catalog table, creating the table if it does not exist."""
    return create_checkpointed_writer(stream, checkpoint, interval).toTable(
        table, "parquet"
    )


def totals_per_file(ratings: DataFrame) -> DataFrame:
    """Compute control totals of loaded ratings per ``file_name``, for reconciliation with the source."""
    return ratings.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_usable()).alias("usable_rows"),
        F.sum(F.when(is_usable(), F.col("rating")).otherwise(0.0)).alias("rating_sum"),
        F.max("timestamp").alias("last_timestamp"),
    )


def validate_ratings(
    ratings: DataFrame,
    store: TableStore,
    interval: str | None = None,
    period_days: int = 1,
) -> StreamingQuery:
    """Write deduplicated valid votes to ``clean_ratings``, and invalid rows with their reason to ``quarantine``.

    Duplicates can arrive arbitrarily late, so Spark's streaming deduplication would have to keep a second copy of
    the whole table as state. Instead the table is partitioned into periods of ``period_days``, and each vote is checked
    against its own partition only. Late votes are few but span many partitions, so they are deduplicated separately
    from the current ones, which lets them be broadcast.
    """
    period_expr = f"pmod(timestamp div {period_days * _SECONDS_PER_DAY}, {_PERIODS})"

    def validate_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated_df = batch_df.withColumn("reason", rejection_reason())
        is_valid = F.col("reason").isNull()
        draft.append(QUARANTINE, validated_df.filter(~is_valid))
        valid_df = validated_df.filter(is_valid).select(schemas.RATINGS.names)
        if CLEAN_RATINGS_TABLE not in draft:
            draft.write(CLEAN_RATINGS_TABLE, valid_df.distinct(), period_expr)
            return
        arrival_dfs = _split_current_and_late(valid_df, period_expr)
        draft.append(
            CLEAN_RATINGS_TABLE,
            union_all(
                _exclude_stored_votes(draft.read(CLEAN_RATINGS_TABLE, near=df), df)
                for df in arrival_dfs
            ),
        )

    return stream_into_store(ratings, store, validate_batch, interval)


def extend_all_info(
    ratings: DataFrame,
    metadata: DataFrame,
    credits: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Denormalize incoming ratings and append them to ``all_info``, using the same join as the full build.

    A table too large to broadcast is first semi-joined to the batch's movies, to avoid shuffling all of it per batch.
    """

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        movie_ids_df = batch_df.select(F.col("movieid").alias("id")).distinct()
        movies_df, credits_df = (
            (
                df
                if fits_broadcast(df)
                else lookup_join(df, movie_ids_df, "id", "left_semi")
            )
            for df in (metadata, credits)
        )
        draft.append(ALL_INFO_TABLE, join_all_info(movies_df, batch_df, credits_df))

    return stream_into_store(ratings, store, append_batch, interval)


def _split_current_and_late(votes: DataFrame, period_expr: str) -> list[DataFrame]:
    period_counts = dict(votes.groupBy(F.expr(period_expr)).count().collect())
    min_count = _CURRENT_PERIOD_FRACTION * sum(period_counts.values())
    is_current = F.expr(period_expr).isin(
        [period for period, count in period_counts.items() if count >= min_count]
    )
    labeled_df = votes.distinct().withColumn(
        "arrival", F.when(is_current, "current").otherwise("late")
    )
    return materialize_partitions(labeled_df, "arrival", ["current", "late"], "votes")


def _exclude_stored_votes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    if fits_broadcast(incoming_df):
        existing_df = existing_df.join(
            F.broadcast(incoming_df), incoming_df.columns, "left_semi"
        )
    return incoming_df.join(existing_df, incoming_df.columns, "left_anti")
