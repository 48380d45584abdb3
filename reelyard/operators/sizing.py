"""Table size estimates and the broadcast and partitioning decisions based on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20
_ADAPTIVE_COALESCING_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, but a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count for a table: the session's setting, or fewer for a small table."""
    spark = df.sparkSession
    num_partitions = max(
        estimate_size_bytes(df) // _SMALL_INPUT_BYTES_PER_CORE,
        spark.sparkContext.defaultParallelism,
    )
    return min(num_partitions, get_shuffle_partitions(spark))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to split, to parallelize expensive per-row work.

    A large table already has a partition for every core and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def compact_small_output(df: DataFrame) -> DataFrame:
    """Reduce the partition count before a write when the inputs are small, unless AQE coalescing is enabled.

    Upstream parallelism is preserved. Each partition is shuffled as a whole, so a task retry cannot split one.
    """
    spark = df.sparkSession
    if all(
        spark.conf.get(conf_key) == "true" for conf_key in _ADAPTIVE_COALESCING_CONFS
    ):
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    num_files = max(
        input_bytes // _SMALL_INPUT_BYTES_PER_CORE,
        spark.sparkContext.defaultParallelism,
    )
    return (
        df.repartitionById(num_files, F.spark_partition_id())
        if 2 * num_files < get_shuffle_partitions(spark)
        else df
    )
