"""A large pre-partitioned, cached table for iterative jobs that repeatedly join it to updated values."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import SALT_COLUMN, Salting
from reelyard.operators.sizing import fits_broadcast, choose_partition_count
from reelyard.sources.scratch import materialize


class BlockedTable:
    """A cached table partitioned into blocks by ``group_col``, for joining on ``key`` and aggregating by group.

    The rows are shuffled once. After that, each lookup row is sent only to the blocks that contain its key.
    Blocks hold whole groups, so aggregation shuffles one row per group. Only hot groups are salted across blocks.
    """

    def __init__(self, df: DataFrame, group_col: str, key: str):
        salting = Salting.measure(df, group_col)
        self._key = key
        self._blocks = choose_partition_count(df)
        block_id = F.pmod(F.hash(*salting.join_columns), F.lit(self._blocks))
        self._rows = self._in_blocks(
            salting.spread(df).withColumn("_block", block_id).drop(SALT_COLUMN)
        ).persist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join with a lookup table that has one row per join key."""
        if fits_broadcast(lookup_df):
            return self._rows.join(F.broadcast(lookup_df), self._key).drop("_block")
        routed_df = self._in_blocks(self._routes.join(lookup_df, self._key)).hint(
            "shuffle_hash"
        )
        return self._rows.join(routed_df, ["_block", self._key]).drop("_block")

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._rows.unpersist()

    @cached_property
    def _routes(self) -> DataFrame:
        return materialize(self._rows.select("_block", self._key).distinct(), "routes")

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._blocks, "_block")
