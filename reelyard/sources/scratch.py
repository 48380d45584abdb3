"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

Data written here outlives any executor. Each use gets a new folder, which is removed when the
application ends, or earlier at the end of an enclosing :func:`scratch_scope`.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.sizing import compact_small_output
from reelyard.sessions import settings
from reelyard.sources.filesystem import OwnedFolder, SharedPath

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, and set it as Spark's checkpoint directory if none is set.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelyard-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared directory and return its path."""
    return create_removable_folder(spark, label).location


def create_removable_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Like :func:`create_scratch_folder`, but return a handle so the caller can delete the directory early."""
    folder = OwnedFolder(spark, shared_folder(spark), f"reelyard-{label}")
    folder.remove_when_application_ends()
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running jobs do not accumulate them."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates lineage, freezes nondeterministic results, and gives the planner accurate size statistics.
    """
    return materialize_result(df.sparkSession, lambda: df, label)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like :func:`materialize`, but delete any scratch data created by ``compute`` once the result is written."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope():
        compact_small_output(df := compute()).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, column: str, values: Sequence[str], label: str
) -> list[DataFrame]:
    """Like :func:`materialize`, but partition by ``column`` in one pass and return a DataFrame per value."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    # A task that hits this writer limit sorts its remaining rows by the partition column, which spills on large tasks.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(values) + 1)}
    ):
        df.write.parquet(path, partitionBy=column, compression="zstd")
    folders = [f"{path}/{column}={value}" for value in values]
    for folder in folders:
        SharedPath(spark, folder).make_folder()
    return [
        spark.read.schema(df.drop(column).schema).parquet(folder) for folder in folders
    ]
