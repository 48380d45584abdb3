"""Versioned job output: named Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, and a small versioned manifest then lists the directories
that make up each table. Readers see only listed directories, so a job that fails midway leaves the previous
version intact, and nothing is ever overwritten or deleted::

    output/_versions/2.json
    output/genre_counts/v1-3f0c.../part-*.parquet
    output/genre_counts/v2-9ab1.../part-*.parquet

Updates are copy-on-write, so reading a table is always a plain Parquet scan. A table may be partitioned, for
example by hash bucket or day, so that a small update touches only a small fraction of it.

A store supports one writer at a time and any number of concurrent readers.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import groupby
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.functions.columns import quoted
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import get_shuffle_partitions
from reelyard.sources.filesystem import SharedPath
from reelyard.sources.scratch import create_scratch_folder

MAX_APPENDED_FOLDERS = 32

_PARTITION_COLUMN = "_part"
_TABLE_FILE_PATTERN = r"/(v\d+-[0-9a-f]{32}(/_part=[^/]+)?/[^/]+)$"


def hash_buckets(spark: SparkSession, *columns: str) -> str:
    """Return a ``part_by`` expression that hashes 64-bit id columns into one bucket per shuffle partition."""
    id_exprs = ", ".join(f"bigint({quoted(name)})" for name in columns)
    return f"pmod(xxhash64({id_exprs}), {get_shuffle_partitions(spark)})"


@dataclass
class _TableMetadata:
    """A table's manifest entry. ``part_by`` is its partition SQL; ``folders`` maps directories to tombstoned files."""

    schema: dict[str, Any]
    part_by: str | None
    folders: dict[str, list[str]] = field(default_factory=dict)


class Snapshot:
    """The tables and free-form properties of one version. Version 0 is the empty store."""

    def __init__(self, spark: SparkSession, folder: str, version: int):
        self.spark = spark
        self.folder = folder
        self.version = version
        manifest = (
            json.loads(_version_file(spark, folder, version).read_text())
            if version
            else {}
        )
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the sorted table names in this version."""
        return sorted(self._tables)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the table as of this version, unaffected by later commits.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        if name not in self:
            raise KeyError(
                f"version {self.version} of {self.folder} has no table {name!r}"
            )
        return self._scan(
            self._tables[name], _prune_partition_folders(self._tables[name], near)
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's active directories in this version; its other directories hold only history."""
        return [f"{self.folder}/{path}" for path in sorted(self._tables[name].folders)]

    def _scan(self, table: _TableMetadata, paths: Iterable[str]) -> DataFrame:
        active_paths = (
            self._files(table, path) if table.folders.get(path) else [path]
            for path in paths
        )
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.parquet(
            *[f"{self.folder}/{path}" for group in active_paths for path in group]
        )

    def _files(self, table: _TableMetadata, folder: str) -> list[str]:
        file_names = set(self._path(folder).children()) - set(table.folders[folder])
        return [
            f"{folder}/{name}"
            for name in sorted(file_names)
            if name.endswith(".parquet")
        ]

    def _path(self, path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{path}")


class Draft(Snapshot):
    """An open transaction that builds the next version. Reads include its uncommitted changes.

    Each write method creates the table if needed and returns the new rows read back from storage, to avoid recomputing
    them. ``part_by`` is a SQL expression for a bounded-cardinality integer, and applies only when a table is created.
    """

    def write(self, name: str, df: DataFrame, part_by: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        self._tables[name] = _TableMetadata(df.schema.jsonValue(), part_by)
        return self._add(name, df)

    def append(self, name: str, df: DataFrame, part_by: str | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        if name not in self:
            return self.write(name, df, part_by)
        added_df = self._add(name, df)
        self._merge_small_folders(name)
        return added_df

    def merge(
        self,
        name: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        part_by: str | None = None,
    ) -> DataFrame:
        """Rewrite the partitions that ``df`` maps to by applying ``combine`` to the union of existing and new rows."""
        if name not in self:
            return self.write(name, combine(df), part_by)
        affected_folders = _prune_partition_folders(self._tables[name], df)
        return self._add(
            name, combine(self._take_out(name, affected_folders).unionByName(df))
        )

    def replace(
        self, name: str, df: DataFrame, key: Sequence[str], of: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with the same key. Key comparison is null-safe.

        Pass ``of`` to list the keys to replace when some of them have no new rows. The key columns are scanned to find
        the files with matching rows, and only those files are rewritten. Hot keys are salted.
        """
        if name not in self:
            return self.write(name, df)
        table = self._tables[name]
        key_struct = F.struct(*key).alias("_key")
        file_keys_df = self.read(name).select(key_struct, "_metadata.file_path")
        previous_folders = dict(table.folders)
        added_df = self._add(name, df)
        keys_df = (added_df if of is None else of).select(key_struct)
        matched_files_df = (
            lookup_join(file_keys_df, keys_df, "_key", "left_semi")
            .select("file_path")
            .distinct()
        )
        paths = matched_files_df.select(
            F.regexp_extract("file_path", _TABLE_FILE_PATTERN, 1)
        ).collect()
        if files := [f"{name}/{path}" for (path,) in paths]:
            retained_df = lookup_join(
                self._scan(table, files).select("*", key_struct),
                keys_df,
                "_key",
                "left_anti",
            )
            self._add(name, retained_df.drop("_key"))
            self._retire(table, files)
        elif added_df.isEmpty():
            table.folders = previous_folders
        self._merge_small_folders(name)
        return added_df

    def _add(self, name: str, df: DataFrame) -> DataFrame:
        table = self._admit_columns(name, df)
        folder = f"{name}/v{self.version + 1}-{uuid4().hex}"
        if table.part_by is None:
            df.write.parquet(f"{self.folder}/{folder}")
            new_folders = [folder]
        else:
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, F.expr(table.part_by)
            ).hint("rebalance", _PARTITION_COLUMN)
            partitioned_df.write.parquet(
                f"{self.folder}/{folder}", partitionBy=_PARTITION_COLUMN
            )
            new_folders = [
                f"{folder}/{child}"
                for child in self._path(folder).children()
                if child.startswith(_PARTITION_COLUMN)
            ]
        table.folders |= {path: [] for path in new_folders}
        return self._scan(table, new_folders)

    def _take_out(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Remove directories from the table's manifest entry and return their rows."""
        table = self._tables[name]
        removed_df = self._scan(table, folders)
        for folder in folders:
            del table.folders[folder]
        return removed_df

    def _retire(self, table: _TableMetadata, files: Sequence[str]) -> None:
        for folder, paths in groupby(
            sorted(file.rsplit("/", 1) for file in files), lambda path: path[0]
        ):
            table.folders[folder] += [file_name for _, file_name in paths]
            if not self._files(table, folder):
                del table.folders[folder]

    def _merge_small_folders(self, name: str) -> None:
        """Bound the directory count by compacting the smaller half of the directories in any partition with too many."""
        small_folders = []
        for _, group in groupby(
            sorted(self._tables[name].folders, key=_parse_partition_value),
            _parse_partition_value,
        ):
            if len(folders := list(group)) > MAX_APPENDED_FOLDERS:
                small_folders += sorted(
                    folders, key=lambda folder: self._path(folder).size()
                )[: MAX_APPENDED_FOLDERS // 2]
        if small_folders:
            self._add(name, self._take_out(name, small_folders))

    def _admit_columns(self, name: str, df: DataFrame) -> _TableMetadata:
        """Evolve the table schema by adding any new columns, which read as null for existing rows."""
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        for column in df.schema:
            if column.name not in schema.names:
                schema.add(column)
            elif (
                column.dataType.simpleString()
                != schema[column.name].dataType.simpleString()
            ):
                raise ValueError(
                    f"column {column.name!r} of table {name!r} cannot change its type"
                )
        table.schema = schema.jsonValue()
        return table

    def _publish(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps({"tables": tables, "properties": self.properties})
        _version_file(self.spark, self.folder, self.version + 1).publish_text(manifest)


class TableStore:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        return Snapshot(
            self.spark,
            self.folder,
            self._latest_version() if version is None else version,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the table."""
        return self.snapshot().read(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table in a single commit and return the rows read back from storage."""
        with self.commit() as draft:
            return draft.write(name, df)

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Stage changes in a draft, and commit them as one version if the block exits without error."""
        draft = Draft(self.spark, self.folder, self._latest_version())
        yield draft
        draft._publish()

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not _version_file(self.spark, self.folder, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create a store in the shared scratch space, for results that need not outlive the application."""
    return TableStore(spark, create_scratch_folder(spark, label))


def _prune_partition_folders(table: _TableMetadata, df: DataFrame | None) -> list[str]:
    if df is None or table.part_by is None:
        return list(table.folders)
    partition_values = {
        str(value) for (value,) in df.selectExpr(table.part_by).distinct().collect()
    }
    return [
        folder
        for folder in table.folders
        if _parse_partition_value(folder) in partition_values
    ]


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _version_file(spark: SparkSession, folder: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{folder}/_versions/{version}.json")
