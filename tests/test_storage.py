"""Tests for scratch storage and the versioned table store."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelyard.concurrency import map_concurrently
from reelyard.sessions import settings
from reelyard.sources.scratch import (
    materialize,
    materialize_partitions,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from reelyard.sources.store import TableStore
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, table

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def make_stub_session(master, checkpoint_dir):
    """Return a minimal SparkSession stub for `shared_folder`. The cluster addresses used with it are fake."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_shared_folder_has_default_in_local_mode():
    assert Path(shared_folder(make_stub_session("local[2]", None))).is_dir()


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder(label):
        return Path(urlparse(create_scratch_folder(spark, label)).path)

    unscoped_folder = create_folder("outside")
    with scratch_scope():
        scoped_folders = [
            create_folder("direct"),
            *map_concurrently(spark, create_folder, ["threaded"]),
        ]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediates = []
    result = materialize_result(
        spark,
        lambda: intermediates.append(materialize(spark.range(3), "step"))
        or intermediates[0],
        "test",
    )
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediates[0].inputFiles()
    )
    assert_same_rows(result, zip(range(3)))


def test_materialize_coalesces_small_partitions_into_few_files(spark, as_if_large):
    parallelism = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(5 * parallelism)}):
        materialized_df = materialize(
            spark.range(5000)
            .repartition("id")
            .withColumn("task", F.spark_partition_id()),
            "test",
        )
    assert (
        len(materialized_df.inputFiles()) <= parallelism
        and materialized_df.select("task").distinct().count() == 5 * parallelism
    )
    assert_same_rows(materialized_df.select("id"), zip(range(5000)))


def test_materialize_partitions_returns_empty_df_for_empty_partition(spark):
    populated_df, empty_df = materialize_partitions(
        table(spark, KEY_VALUE_SCHEMA, [(1, "a")]), "v", ["a", "b"], "test"
    )
    assert (collect_rows(populated_df), collect_rows(empty_df), empty_df.columns) == (
        [(1,)],
        [],
        ["k"],
    )


def test_failed_commit_publishes_nothing(spark, store):
    store.write("t", table(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(ZeroDivisionError), store.commit() as txn:
        txn.write("t", table(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
        txn.write("other", table(spark, KEY_VALUE_SCHEMA, []))
        assert collect_rows(txn.read("t")) == [(1, "new")]
        raise ZeroDivisionError
    assert collect_rows(store.read("t")) == [
        (1, "old")
    ] and store.snapshot().names() == ["t"]


def test_earlier_versions_stay_readable(spark, store):
    store.write("t", table(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    store.write("t", table(spark, KEY_VALUE_SCHEMA, []))
    assert collect_rows(store.read("t")) == [] and collect_rows(
        store.snapshot(1).read("t")
    ) == [(1, "old")]
    with pytest.raises(KeyError):
        store.snapshot(0).read("t")


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        with store.commit() as txn:
            txn.properties["count"] = txn.properties.get("count", 0) + 1
        assert (
            store.snapshot().version == store.snapshot().properties["count"] == version
        )


def test_concurrent_commit_conflict_fails_second_committer(store):
    with pytest.raises(FileExistsError), store.commit(), store.commit() as winning_txn:
        winning_txn.properties["winner"] = True
    assert store.snapshot().properties == {"winner": True}


def test_repeated_replace_and_append_match_reference_and_read_without_join(
    spark, store, either_size
):
    rng = random.Random(1)
    expected = [(k, "untouched") for k in range(10, 3000)]
    initial_files = store.write(
        "t", table(spark, KEY_VALUE_SCHEMA, expected)
    ).inputFiles()
    for step in range(7):
        keys = rng.sample([None, *range(6)], 3)
        replacement_rows = [(k, f"step {step}") for k in keys[:2]]
        appended_rows = [(keys[0], "appended")]
        with store.commit() as txn:
            txn.replace(
                "t",
                table(spark, KEY_VALUE_SCHEMA, replacement_rows).coalesce(1),
                ["k"],
                of=table(spark, "k int", zip(keys)),
            )
            txn.append("t", table(spark, KEY_VALUE_SCHEMA, appended_rows))
        expected = (
            [row for row in expected if row[0] not in keys]
            + replacement_rows
            + appended_rows
        )
    assert_same_rows(store.read("t"), expected)
    assert set(initial_files) < set(store.read("t").inputFiles())
    assert not any(
        node in get_physical_plan(store.read("t")) for node in ("Exchange", "Join")
    )


def test_merge_rewrites_only_affected_partitions(spark, store):
    def merge_and_list_folders(rows):
        with store.commit() as txn:
            txn.merge(
                "t",
                table(spark, KEY_VALUE_SCHEMA, rows),
                lambda df: df.distinct(),
                "pmod(k, 4)",
            )
        return set(store.snapshot().folders("t"))

    before = merge_and_list_folders([(k, "a") for k in range(8)])
    after = merge_and_list_folders([(1, "a"), (5, "b")])
    assert len(before & after) == 3 and merge_and_list_folders([]) == after
    assert_same_rows(store.read("t"), [*((k, "a") for k in range(8)), (5, "b")])
    assert_same_rows(
        store.snapshot().read("t", near=table(spark, "k int", [(9,)])),
        [(1, "a"), (5, "a"), (5, "b")],
    )


def test_appends_are_compacted_within_folder_limit(spark, store, monkeypatch):
    monkeypatch.setattr("reelyard.sources.store.MAX_APPENDED_FOLDERS", 4)
    with store.commit() as txn:
        for num_rows in range(7):
            txn.append("t", spark.range(num_rows, numPartitions=1))
    assert len(store.snapshot().folders("t")) <= 4
    assert_same_rows(
        store.read("t"),
        [(value,) for num_rows in range(7) for value in range(num_rows)],
    )


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    store.write("t", table(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with store.commit() as txn:
        txn.append("t", table(spark, "k int, extra int", [(2, 5)]))
        with pytest.raises(ValueError, match="type"):
            txn.append("t", table(spark, "k string", [("x",)]))
    assert_same_rows(store.read("t"), [(1, "a", None), (2, None, 5)])
