"""Shard assignment by weighted rendezvous hashing over regions, racks and shards, using only DataFrame functions.

At each level, every child samples an exponential arrival time from a hash of the document id, with a rate equal to
its weight, and the earliest child is selected. Changing a weight affects only the samples along one path, so
documents move only into or out of those subtrees (Weil et al., "CRUSH", 2006).

With a plain tree, adding a shard would still move some documents between existing shards. To avoid this, a shard
can be *reserved*: it contributes to its ancestors' weights, but each subtree's arrival time is delayed until its
first active shard arrives. Activating the shard only removes that delay, so every document that moves goes to the
new shard.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column
from reelyard.llm.documents import bind_once
from reelyard.operators.joins import lookup_join
from reelyard.sources.scratch import materialize

TOPOLOGY_LEVELS = ("region", "rack", "shard")

_INFINITE_ARRIVAL_TIME = float("inf")


@dataclass(frozen=True)
class Shard:
    """A topology leaf. Active shards receive documents in proportion to their weight; reserved shards receive none."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    reserved: bool = False


def even_shards(
    count: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards 0 to ``count - 1``.

    The rest of the last region is filled with reserved shards to minimize data movement when scaling out.
    """
    shards_per_region = racks_per_region * shards_per_rack
    shard_ids = range(count + -count % shards_per_region)
    return [
        Shard(n // shards_per_region, n // shards_per_rack, n, reserved=n >= count)
        for n in shard_ids
    ]


def get_shard_placement(key: Column, shards: Sequence[Shard]) -> Column:
    """Return a struct of ``region``, ``rack`` and ``shard`` for an integer key. Null is treated as a regular key."""
    if all(shard.reserved for shard in shards) or not all(
        0 < shard.weight < _INFINITE_ARRIVAL_TIME for shard in shards
    ):
        raise ValueError(
            "weights must be positive and finite, and at least one shard must be open"
        )
    if len({shard.shard for shard in shards}) < len(shards):
        raise ValueError("shard numbers must be unique")
    tree = F.from_json(
        F.lit(json.dumps(_build_subtrees(shards, TOPOLOGY_LEVELS, ""))),
        _build_subtrees_schema(len(TOPOLOGY_LEVELS)),
    )
    path = _select_shard_path(key.cast("bigint"), tree, len(TOPOLOGY_LEVELS) - 1)
    return bind_once(
        path,
        lambda node_ids: F.struct(
            *(
                node_ids[depth].alias(level)
                for depth, level in enumerate(TOPOLOGY_LEVELS)
            )
        ),
    )


def assign_shards(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, the 0-based row number in the shard by id, nulls last.

    Rows with the same id get the same shard and consecutive slots. Numbering a shard is parallelized across tasks.
    """
    document = F.struct(
        *map(as_column, docs.drop(*TOPOLOGY_LEVELS, "slot").columns)
    ).alias("document")
    assigned_df = docs.select(
        document,
        get_shard_placement(F.col("doc_id"), shards).alias("place"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [
        F.col("place.shard"),
        F.asc_nulls_last("document.doc_id"),
        F.col("origin"),
    ]
    sorted_df = assigned_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    run_key = F.struct("place.shard", F.spark_partition_id().alias("range")).alias(
        "run"
    )
    indexed_df = materialize(
        sorted_df.select(
            "document", "place", run_key, F.monotonically_increasing_id().alias("row")
        ),
        "slots",
    )

    run_stats_df = indexed_df.groupBy("run").agg(
        F.count("*").alias("rows"), F.min("row").alias("first_row")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("run.shard").orderBy("run.range")
    ) - F.col("rows")
    offsets_df = materialize(
        run_stats_df.select(
            "run", (preceding_rows - F.col("first_row")).alias("shift")
        ),
        "slot-shifts",
    )
    slot = (F.col("row") + F.col("shift")).alias("slot")
    return lookup_join(indexed_df, offsets_df, "run").select(
        "document.*", "place.*", slot
    )


def write_shards(docs: DataFrame, shards: Sequence[Shard], path: str) -> None:
    """Write the documents and their slots to a new directory as Parquet, partitioned by ``region=/rack=/shard=``."""
    assign_shards(docs, shards).sortWithinPartitions(
        *TOPOLOGY_LEVELS, "slot"
    ).write.partitionBy(*TOPOLOGY_LEVELS).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str
) -> list[dict]:
    nodes, get_node_id = [], attrgetter(levels[0])
    for node_id, group in groupby(sorted(shards, key=get_node_id), get_node_id):
        leaves, path = list(group), f"{parent_path}/{node_id}"
        node = {
            "number": node_id,
            "path": path,
            "weight": float(sum(leaf.weight for leaf in leaves)),
        }
        node["all_open"] = not any(leaf.reserved for leaf in leaves)
        nodes.append(
            node | {"children": _build_subtrees(leaves, levels[1:], path)}
            if levels[1:]
            else node
        )
    return nodes


def _build_subtrees_schema(num_levels: int) -> str:
    children_field = (
        f", children: {_build_subtrees_schema(num_levels - 1)}"
        if num_levels > 1
        else ""
    )
    return f"array<struct<number: int, path: string, weight: double, all_open: boolean{children_field}>>"


def _select_shard_path(key: Column, nodes: Column, height: int) -> Column:
    """Select the node with the earliest arrival time at each level and return the node ids down to the shard."""
    arrival_times = F.transform(
        nodes,
        lambda node, index: F.struct(
            _compute_arrival_time(key, node, height), index.alias("index")
        ),
    )
    selected_node = nodes[F.array_min(arrival_times)["index"]]
    if height == 0:
        return F.array(selected_node["number"])
    return bind_once(
        selected_node,
        lambda node: F.concat(
            F.array(node["number"]),
            _select_shard_path(key, node["children"], height - 1),
        ),
    )


def _compute_arrival_time(key: Column, node: Column, height: int) -> Column:
    """Return the node's sampled time plus the delay between its earliest shard and its earliest active shard.

    The exponential distribution is memoryless, so the result is also exponential, with the active weight as its rate.
    """
    if height == 0:
        delay = F.lit(_INFINITE_ARRIVAL_TIME)
    else:
        earliest_active = F.array_min(
            F.transform(
                node["children"],
                lambda child: _compute_arrival_time(key, child, height - 1),
            )
        )
        delay = earliest_active - F.array_min(
            F.transform(node["children"], lambda child: _sample_exponential(key, child))
        )
    return _sample_exponential(key, node) + F.when(node["all_open"], 0.0).otherwise(
        delay
    )


def _sample_exponential(key: Column, node: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, node["path"]), 12) + 0.5) / 2.0**52
    return -F.log(uniform) / node["weight"]
