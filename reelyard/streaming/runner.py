"""Helpers for replaying tables as streams and starting streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelyard.sessions import settings
from reelyard.sources.scratch import create_scratch_folder, scratch_scope
from reelyard.sources.store import Draft, TableStore

_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFS = {
    _STATE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_FILES_PER_BATCH = 4


def replay_as_stream(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of roughly ``num_batches`` micro-batches, e.g. for a backfill."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'replay')}/rows"
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
    ).parquet(folder)
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    )
    return reader.parquet(folder)


def create_checkpointed_writer(
    stream: DataFrame, checkpoint: str, interval: str | None = None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers every ``interval``, or by default stops once it has caught up."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def stream_into_store(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of new or updated rows and commit the result as one store version.

    The batch id is committed with the version, which makes the write idempotent when Spark replays a batch.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.snapshot().properties.get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{store.folder} holds batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
            )
        if batch_id == last_batch_id:
            # Force evaluation: Spark commits a batch's state only after its rows have been computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit() as draft:
            process_batch(draft, batch_df)
            draft.properties["batch_id"] = batch_id

    with settings(stream.sparkSession, _get_state_store_confs(stream.sparkSession)):
        writer = create_checkpointed_writer(
            stream, f"{store.folder}/_checkpoint", interval
        )
        return writer.outputMode("update").foreachBatch(commit_batch).start()


def _get_state_store_confs(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings that the session has not already configured.

    No job here drops late rows, so state is never evicted and would outgrow the executors' heaps.
    """
    return {
        key: value
        for key, value in _ROCKSDB_STATE_CONFS.items()
        if spark.conf.get(key, None) is None
    }
