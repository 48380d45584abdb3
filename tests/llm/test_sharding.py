from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from reelyard.llm.sharding import (
    Shard,
    assign_shards,
    even_shards,
    get_shard_placement,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df

NUM_KEYS = 12_000


def get_shard_assignments(spark, *trees):
    shard_columns = (
        get_shard_placement(F.col("id"), tree)["shard"].alias(f"tree_{n}")
        for n, tree in enumerate(trees)
    )
    return [
        column.to_pylist()
        for column in spark.range(NUM_KEYS).select(*shard_columns).toArrow().columns
    ]


@pytest.mark.parametrize("counts", [range(1, 15), range(39, 43)])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark, counts):
    for count, (before, after) in zip(
        counts, pairwise(get_shard_assignments(spark, *map(even_shards, counts)))
    ):
        assert {new for old, new in zip(before, after) if new != old} == {count}
        sizes = Counter(after)
        assert sorted(sizes) == list(range(count + 1))
        assert all(
            abs(size - NUM_KEYS / len(sizes)) < 4.5 * (NUM_KEYS / len(sizes)) ** 0.5
            for size in sizes.values()
        )


def test_increasing_shard_weight_moves_keys_only_into_its_subtrees(spark):
    tree = even_shards(36)
    before, after = get_shard_assignments(
        spark, tree, [replace(tree[0], weight=5.0), *tree[1:]]
    )
    assert after.count(0) == pytest.approx(NUM_KEYS * 5 / 40, rel=0.1)
    for old, new in (
        (tree[old], tree[new]) for old, new in zip(before, after) if old != new
    ):
        assert (
            new.region == 0
            and (old.region != 0 or new.rack == 0)
            and (old.rack != 0 or new.shard == 0)
        )


def test_slots_are_contiguous_and_ordered_by_doc_id(spark, either_size):
    rows = [*((n, "text") for n in range(400)), *[(7, "hot")] * 200, *EDGE_CASE_ROWS]
    assigned_rows = assign_shards(
        make_corpus_df(spark, rows).repartition(5), even_shards(3)
    ).collect()
    assert_same_rows([row[:2] for row in assigned_rows], rows)
    sort_keys_by_shard = defaultdict(list)
    for row in sorted(assigned_rows, key=lambda row: row.slot):
        assert row.slot == len(sort_keys_by_shard[row.shard])
        sort_keys_by_shard[row.shard].append((row.doc_id is None, row.doc_id or 0))
    assert all(
        sort_keys == sorted(sort_keys) for sort_keys in sort_keys_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    write_shards(docs_df, even_shards(5), f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
    assert list(tmp_path.glob("shards/region=0/rack=0/shard=*"))


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, weight=0.0)], [Shard(0, 0, 0), Shard(0, 1, 0)]]
)
def test_rejects_invalid_shard_trees(spark, tree):
    with pytest.raises(ValueError):
        get_shard_placement(F.col("id"), tree)
