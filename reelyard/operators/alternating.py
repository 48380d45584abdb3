"""Block-partitioned alternating optimization (as in ALS) of one factor vector per id in two key columns.

Each side is fitted in turn from the labels and the other side's vectors. The rows are shuffled once into blocks by each
key and materialized; after that, only vectors are transferred. Several blocks share a *delivery*: a scratch table
partition holding the deduplicated vectors they need. Each task reads one block and its delivery. A hot id is salted
across several blocks, which emit partial sums instead of its vector.

Blocks are few and large because every block reads a whole delivery in every iteration, and each additional delivery
duplicates most vectors. Sorting rows takes far more memory than fitting them, so each block is split into *sections*
that are sorted by separate tasks.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelyard.operators import block_fitting
from reelyard.operators.block_fitting import MESSAGE_SCHEMA, SUMS, VECTORS, UpdateRule
from reelyard.operators.combining import union_all
from reelyard.operators.joins import SALT_COLUMN, Salting
from reelyard.operators.sizing import fits_broadcast, get_shuffle_partitions
from reelyard.sources.filesystem import OwnedFolder
from reelyard.sources.scratch import materialize, create_removable_folder

ROWS_PER_SECTION = 8_000_000
ROWS_PER_BLOCK = 4 * ROWS_PER_SECTION
BLOCKS_PER_SHUFFLE = 12

_MESSAGE_SPARK_SCHEMA = from_arrow_schema(MESSAGE_SCHEMA)
_RESULT_PARTITION = -1

# Salt hot ids as if there were this many times more sections, to keep section sizes balanced.
_SALT_MULTIPLIER = 4


class AlternatingBlocks:
    """Training data partitioned into blocks for alternating optimization.

    Expects ``count`` rows with two integer ``keys`` and a ``label``, all non-null. Call :meth:`close` when done.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], label: str, count: int):
        spark = self._spark = df.sparkSession
        self._label, self._folders = label, []
        cores = (
            1
            if fits_broadcast(df)
            else min(
                spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
            )
        )
        self._per_side = cores * max(math.ceil(count / (cores * ROWS_PER_BLOCK)), 1)
        self._sections = max(math.ceil(count / (self._per_side * ROWS_PER_SECTION)), 1)
        self._deliveries = math.ceil(self._per_side / BLOCKS_PER_SHUFFLE)

        id_cols = [
            F.col(key).cast("bigint").alias(f"id_{side}")
            for side, key in enumerate(keys)
        ]
        assigned_df = self._placed(
            df.select(*id_cols, F.col(label).cast("double").alias("label"))
        )
        shuffled_df = assigned_df.mapInArrow(
            block_fitting.deal_rows, _MESSAGE_SPARK_SCHEMA
        ).repartitionById(self._parts(1).stop, "part")
        tiled_df = shuffled_df.groupBy("part").applyInArrow(
            block_fitting.lay_out, _MESSAGE_SPARK_SCHEMA
        )
        self._blocks = _materialize_messages(tiled_df, self._new_folder("blocks"))

    def fit(
        self, rule: UpdateRule, initial_vector: Column, num_iterations: int
    ) -> list[DataFrame]:
        """Fit both sides and return a materialized table of ``id``, ``vector`` and ``<label>_count`` for each key.

        ``initial_vector`` computes the first key's initial vectors from their ``id``. Each iteration updates the
        second key's vectors, then the first key's.
        """
        initial_df = self._wanted(0).withColumn(
            "vector", initial_vector.cast(_vector_type(rule))
        )
        folder = create_removable_folder(self._spark, "deliveries")
        messages_df = _materialize_messages(
            initial_df.mapInArrow(block_fitting.deal_vectors, _MESSAGE_SPARK_SCHEMA),
            folder,
        )
        factor_dfs = []
        for remaining in reversed(range(2 * num_iterations)):
            deliveries = range(self._deliveries if remaining else 0)
            is_final = remaining < 2
            refit = partial(
                block_fitting.refit,
                rule,
                self._sections,
                deliveries,
                _RESULT_PARTITION if is_final else None,
            )
            previous_folder = folder
            folder = create_removable_folder(self._spark, "deliveries")
            messages_df = _materialize_messages(
                self._beside_blocks(remaining % 2, messages_df).mapInArrow(
                    refit, _MESSAGE_SPARK_SCHEMA
                ),
                folder,
            )
            previous_folder.remove()
            if is_final:
                factor_dfs.insert(
                    0,
                    self._as_table(
                        rule, messages_df.where(F.col("part") == _RESULT_PARTITION)
                    ),
                )
        folder.remove()
        return factor_dfs

    def fit_side(self, side: int, rule: UpdateRule, fixed_df: DataFrame) -> DataFrame:
        """Fit and materialize one side's factors, given a fixed ``vector`` for every ``id`` of the other side."""
        refit = partial(
            block_fitting.refit, rule, self._sections, range(0), _RESULT_PARTITION
        )
        fitted_df = self._beside_blocks(
            side, self._deliver(1 - side, fixed_df)
        ).mapInArrow(refit, _MESSAGE_SPARK_SCHEMA)
        return self._as_table(
            rule, _materialize_messages(fitted_df, self._new_folder("results"))
        )

    def fit_shares(self, side: int, rule: UpdateRule, fixed_df: DataFrame) -> DataFrame:
        """Like :meth:`fit_side`, but for additive vectors: a hot id gets several rows of partial results.

        The result is lazy, so consume it before calling :meth:`close`.
        """
        fit = partial(block_fitting.fit_shares, rule, self._sections)
        return self._beside_blocks(side, self._deliver(1 - side, fixed_df)).mapInArrow(
            fit, _row_schema(rule)
        )

    def close(self) -> None:
        """Delete the materialized blocks and intermediate vectors."""
        for folder in self._folders:
            folder.remove()

    def _new_folder(self, label: str) -> OwnedFolder:
        self._folders.append(create_removable_folder(self._spark, label))
        return self._folders[-1]

    def _wanted(self, side: int) -> DataFrame:
        """Return the side's routing table: one row per ``id`` and delivery partition that needs its vector."""
        blocks_df = self._blocks.where(
            F.col("part").between(self._parts(side)[0], self._parts(side)[-1])
        )
        routes_df = blocks_df.where(F.col("kind") == block_fitting.ROUTES)
        return routes_df.mapInArrow(block_fitting.wanted_ids, "part int, id bigint")

    def _deliver(self, side: int, vectors_df: DataFrame) -> DataFrame:
        vectors_df = vectors_df.select("id", "vector")
        routed_df = (
            self._wanted(side).join(vectors_df, "id")
            if self._deliveries > 1
            else vectors_df.withColumn("part", F.lit(0))
        )
        return _materialize_messages(
            routed_df.mapInArrow(block_fitting.deal_vectors, _MESSAGE_SPARK_SCHEMA),
            self._new_folder("deliveries"),
        )

    def _parts(self, side: int) -> range:
        """Return the partition ids of a side's sections, which are assigned to its blocks round-robin."""
        count = self._per_side * self._sections
        return range(side * count, (side + 1) * count)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add columns for each side: the row's section, its block's delivery partition, and a hot id flag."""
        assigned_df = df
        num_sections = len(self._parts(0))
        for side, key in enumerate(df.columns[:2]):
            salting = (
                Salting.measure(df, key, _SALT_MULTIPLIER * num_sections)
                if num_sections > 1
                else Salting(key, {})
            )
            section = F.pmod(
                F.hash(key).cast("bigint")
                + (F.col(SALT_COLUMN) if salting.ways else 0),
                F.lit(num_sections),
            )
            columns = {
                f"section_{side}": (self._parts(side).start + section).cast("int"),
                f"delivery_{side}": (section % self._per_side % self._deliveries).cast(
                    "int"
                ),
                f"hot_{side}": salting.is_hot() if salting.ways else F.lit(False),
            }
            assigned_df = (
                salting.spread(assigned_df).withColumns(columns).drop(SALT_COLUMN)
            )
        return assigned_df

    def _beside_blocks(self, side: int, messages_df: DataFrame) -> DataFrame:
        """Co-locate each of the side's blocks with its delivery, one partition per block, without a shuffle."""
        delivery_dfs = [
            messages_df.where(f"part = {i}") for i in range(self._deliveries)
        ]
        block_sections = [
            self._parts(side)[i :: self._per_side] for i in range(self._per_side)
        ]
        block_dfs = [
            self._blocks.where(f"part IN ({', '.join(map(str, parts))})")
            for parts in block_sections
        ]
        colocated_dfs = [
            block_df.union(delivery_dfs[i % len(delivery_dfs)]).coalesce(1)
            for i, block_df in enumerate(block_dfs)
        ]
        # Spark runs a union as one task if every input has a single partition. Adding an empty scan prevents that.
        return union_all([*colocated_dfs, self._blocks.where("part < 0")])

    def _as_table(self, rule: UpdateRule, messages_df: DataFrame) -> DataFrame:
        """Materialize result messages as rows, first moving the partial sums (a few per block) to one partition."""
        sums_df = messages_df.where(F.col("kind") == SUMS).repartition(1)
        result_df = messages_df.where(F.col("kind") == VECTORS).union(sums_df)
        result_df = result_df.mapInArrow(
            partial(block_fitting.as_rows, rule), _row_schema(rule)
        )
        return materialize(
            result_df.withColumnRenamed("count", f"{self._label}_count"), "factors"
        )


def _vector_type(rule: UpdateRule) -> str:
    return f"array<{pa.from_numpy_dtype(rule.dtype)}>"


def _row_schema(rule: UpdateRule) -> str:
    return f"id bigint, vector {_vector_type(rule)}, count bigint"


def _materialize_messages(messages_df: DataFrame, folder: OwnedFolder) -> DataFrame:
    path = f"{folder.location}/rows"
    messages_df.write.parquet(path, partitionBy="part", compression="none")
    return messages_df.sparkSession.read.schema(_MESSAGE_SPARK_SCHEMA).parquet(path)
