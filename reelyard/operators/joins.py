"""Join helpers that handle data skew by broadcasting small tables and salting hot keys."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column
from reelyard.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 1000

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 0.001
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot value of a join key. Other values are not split.

    ``ways`` is keyed by a hash of the value cast to string, so all key types and nulls are handled uniformly.
    """

    key: str
    ways: dict[int, int]

    @classmethod
    def measure(
        cls, facts: DataFrame, key: str, num_partitions: int | None = None
    ) -> "Salting":
        """Sample the table to detect hot keys, which would fill more than half of an average shuffle partition.

        Pass ``num_partitions`` for shuffles that do not use the session's partition count.
        """
        fraction = min(
            max(
                _SAMPLE_BYTES / max(estimate_size_bytes(facts), 1), _MIN_SAMPLE_FRACTION
            ),
            1.0,
        )
        key_hashes = (
            facts.select(key)
            .sample(fraction, seed=0)
            .select(_hash_key(key).alias("value"))
        )
        counts = dict(
            key_hashes.rollup("value")
            .count()
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        total = counts.pop(None, 0)
        return cls._above_half_a_partition(
            key,
            counts,
            total,
            num_partitions or get_shuffle_partitions(facts.sparkSession),
        )

    @classmethod
    def of_counts(cls, key_counts: DataFrame, key: str, count_column: str) -> "Salting":
        """Detect hot keys from precomputed row counts per key, without scanning the fact table."""
        top_keys = (
            key_counts.orderBy(F.desc(count_column))
            .select(_hash_key(key), count_column)
            .take(MAX_HOT_KEYS)
        )
        total = key_counts.agg(F.sum(count_column)).first()[0] or 0
        return cls._above_half_a_partition(
            key, dict(top_keys), total, get_shuffle_partitions(key_counts.sparkSession)
        )

    @classmethod
    def _above_half_a_partition(
        cls, key: str, counts: dict[int, int], total: int, num_partitions: int
    ) -> "Salting":
        bucket_size = math.ceil(total / (2 * num_partitions))
        return cls(
            key,
            {
                key_hash: math.ceil(count / bucket_size)
                for key_hash, count in counts.items()
                if count > bucket_size
            },
        )

    @property
    def join_columns(self) -> list[str]:
        return [self.key, SALT_COLUMN] if self.ways else [self.key]

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _hash_key(self.key).isin(*self.ways)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each row a salt for its key, deterministically so that task retries produce the same salts.

        The input partition id is included in the hash to distribute rows that are exact duplicates.
        """
        if not self.ways:
            return facts
        hashable_columns = [
            name
            for name, dtype in facts.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = F.xxhash64(*map(as_column, hashable_columns), F.spark_partition_id())
        return facts.withColumn(SALT_COLUMN, F.pmod(row_hash, self._ways()).cast("int"))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return (
            lookup.withColumn(
                SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._ways() - 1))
            )
            if self.ways
            else lookup
        )

    def _ways(self) -> Column:
        """Return the number of salt buckets for each row's key.

        Map literal lookups are linear scans, so a set membership check first skips them for keys that are not hot.
        """
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in self.ways.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({entries})")[_hash_key(self.key)]
        ).otherwise(1)


def lookup_join(
    facts: DataFrame,
    lookups: DataFrame | Sequence[DataFrame],
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to one or more lookup tables with few rows per key.

    Lookups within the session's broadcast threshold are broadcast. Larger ones share a single shuffle of the
    fact table, with hot keys salted. Detecting hot keys scans the fact table's join key once; pass
    ``keys_like`` to scan a cheaper table with a similar key distribution instead.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, got {how!r}")
    small_lookups, large_lookups = [], []
    for lookup in [lookups] if isinstance(lookups, DataFrame) else lookups:
        (small_lookups if fits_broadcast(lookup) else large_lookups).append(lookup)
    if large_lookups:
        for lookup in small_lookups if how == "inner" else ():
            # Semi-join to drop unmatched rows before the shuffle; the small lookup's columns are added after it.
            facts, *large_lookups = (
                df.join(F.broadcast(lookup.select(key)), key, "left_semi")
                for df in (facts, *large_lookups)
            )
        salting = Salting.measure(facts if keys_like is None else keys_like, key)
        facts = salting.spread(facts)
        for lookup in large_lookups:
            facts = facts.join(salting.replicate(lookup), salting.join_columns, how)
    for lookup in small_lookups:
        facts = facts.join(F.broadcast(lookup), key, how)
    return facts.drop(SALT_COLUMN)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = [
        as_column(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _hash_key(key: str) -> Column:
    return F.xxhash64(as_column(key).cast("string"))
