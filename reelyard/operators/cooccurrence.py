"""Exact top-k item co-occurrence without a self-join.

Self-joining the memberships would emit every pair of items in a member's basket. Instead, items are hash-partitioned
into groups, with one task per ordered pair of groups. A task owns the first group's items and receives, as arrays,
their members' items from the second group, so each membership is replicated once per group regardless of basket size.
The task counts co-occurring items (partners) in memory and emits only the top k. An item with too many members for one
task is split across several, and the partial counts are summed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.batches import register_pickle_by_value
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import top_per_group
from reelyard.sources.scratch import materialize

ENTRIES_PER_TASK = 8_000_000
ENTRIES_PER_BASKET = 4096

_MAX_FLAGGED_MEMBERS = 62
_PAIRS_PER_STEP = 2**18
_ITEM_STAT_COLUMNS = ("members", "flags", "left_out", "sharers")
_COUNT_COLUMNS = [
    "item",
    "partner",
    "item_members",
    "partner_members",
    "counted",
    "flagged",
]


def top_cooccurring(
    memberships: DataFrame,
    k: int,
    min_shared: int = 1,
    entries_per_task: int = ENTRIES_PER_TASK,
    entries_per_basket: int = ENTRIES_PER_BASKET,
) -> DataFrame:
    """Return the top ``k`` co-occurring items for each item, given (``member``, ``item``) id pairs.

    The output columns are ``item``, ``rank``, ``partner``, ``shared`` and ``similarity``. Partners are ranked by
    cosine similarity, shared / sqrt(members of item * members of partner), with ties broken by the lower id.
    They must have at least ``min_shared`` members in common. Input rows are deduplicated.
    """
    pairs = materialize(
        memberships.select("member", "item").na.drop().distinct(), "memberships"
    )
    members = materialize(
        pairs.groupBy("member").agg(F.count("*").alias("items")).filter("items > 1"),
        "members",
    )

    # Prefix filtering: a qualifying pair must share a member other than the item's `min_shared - 1` members with the
    # largest baskets, so those can be skipped when generating its candidates. They are tracked in a per-item bitmask
    # instead and added to the counts of the pairs found through other members.
    heavy_members = members.filter(F.col("items") > entries_per_basket).orderBy(
        F.desc("items"), "member"
    )
    members_by_bit = {
        1 << bit: row
        for bit, row in enumerate(heavy_members.take(_MAX_FLAGGED_MEMBERS))
    }
    flag = F.coalesce(
        *[
            F.when(F.col("member") == member, bit)
            for bit, (member, _) in members_by_bit.items()
        ],
        F.lit(0),
    )

    pairs_with_size = lookup_join(pairs, members, "member", "left").withColumn(
        "flag", flag.cast("bigint")
    )
    items = pairs_with_size.groupBy("item").agg(
        F.count("*").alias("members"),
        F.bit_or("flag").alias("flags"),
        F.count("items").alias("entries"),
        F.sum("items").alias("load"),
    )
    skip_mask = F.col("left_out")
    skipped_load = sum(
        F.when(skip_mask.bitwiseAND(bit) != 0, size).otherwise(0)
        for bit, (_, size) in members_by_bit.items()
    )
    items = items.withColumn(
        "left_out", _lowest_set_bits(F.col("flags"), min_shared - 1)
    )
    items = items.withColumn("load", F.col("load") - skipped_load)
    items = materialize(
        items.filter((F.col("members") >= min_shared) & (F.col("load") > 0)), "items"
    )

    (entry_count,) = items.agg(F.sum("entries")).first()
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    groups = math.ceil(max((entry_count or 0) / entries_per_task, math.sqrt(cores)))
    items = items.withColumn(
        "sharers", F.least(F.ceil(F.col("load") / entries_per_task), F.lit(groups))
    )
    entries = lookup_join(
        pairs_with_size.filter(F.col("items").isNotNull()),
        items,
        "item",
        keys_like=pairs,
    )
    owner = (
        _item_group(groups) + F.pmod(F.xxhash64("member"), F.col("sharers"))
    ) % groups
    owner = F.when(F.col("flag").bitwiseAND(skip_mask) == 0, owner).alias("owner")
    entries = materialize(entries.select("member", "item", "items", owner), "entries")

    def count_partners(baskets: pa.Table, item_stats: pa.Table) -> pa.Table:
        return _count_partners(baskets, item_stats, k, min_shared)

    task_inputs = _deliver_baskets(
        entries, groups, entries_per_basket
    ), _replicate_item_stats(items, groups)
    baskets, item_stats = (
        df.repartitionById(groups**2, "task").groupBy("task") for df in task_inputs
    )
    counts = (
        baskets.cogroup(item_stats)
        .applyInArrow(
            count_partners, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        )
        .groupBy("item", "partner", "item_members", "partner_members")
        .agg((F.sum("counted") + F.max("flagged")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    shared = F.col("shared").cast("double")
    top_k = top_per_group(
        counts,
        ["item"],
        [(shared * shared / F.col("partner_members")).desc(), "partner"],
        k,
    )
    similarity = shared / F.sqrt(
        F.col("item_members").cast("double") * F.col("partner_members")
    )
    return top_k.select(
        "item", "rank", "partner", "shared", similarity.alias("similarity")
    )


def _lowest_set_bits(bitmask: Column, count: int) -> Column:
    """Return a mask of the lowest ``count`` set bits."""
    higher_bits = F.aggregate(
        F.array_repeat(F.lit(1), count), bitmask, lambda acc, x: acc.bitwiseAND(acc - x)
    )
    return bitmask.bitwiseXOR(higher_bits)


def _item_group(groups: int | Column) -> Column:
    return F.pmod(F.xxhash64("item"), F.lit(groups))


def _task_id(owner_group: Column, partner_group: Column, groups: int) -> Column:
    return (
        (owner_group % groups * groups + partner_group % groups)
        .cast("int")
        .alias("task")
    )


def _deliver_baskets(
    entries: DataFrame, groups: int, entries_per_basket: int
) -> DataFrame:
    """Build bounded basket chunks per task and member: the ``owned`` items and the ``item`` list to pair them with."""
    part = _item_group(
        groups * F.ceil(F.col("items") / (groups * entries_per_basket))
    ).alias("part")
    baskets = entries.groupBy("member", part).agg(F.collect_list("item").alias("item"))
    owned_items = entries.filter(F.col("owner").isNotNull()).groupBy(
        "member", "owner", part
    )
    owned_items = owned_items.agg(F.collect_list("item").alias("owned")).drop("part")
    task = _task_id(F.col("owner"), F.col("part"), groups)
    return owned_items.join(baskets.hint("merge"), "member").select(
        task, "owned", "item"
    )


def _replicate_item_stats(items: DataFrame, groups: int) -> DataFrame:
    """Replicate each item's statistics to every task that owns it or may find it as a partner."""
    items = items.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    owned = items.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("sharers") - 1))
    )
    owned = owned.select(
        _task_id(_item_group(groups) + F.col("share"), F.col("other"), groups),
        "item",
        *_ITEM_STAT_COLUMNS,
    )
    return owned.union(
        items.select(
            _task_id(F.col("other"), _item_group(groups), groups),
            "item",
            *_ITEM_STAT_COLUMNS,
        )
    )


def _count_partners(
    baskets: pa.Table, item_stats: pa.Table, k: int, min_shared: int
) -> pa.Table:
    """Count each owned item's partners, keeping the top ``k``, or all of them if the item is split across tasks."""
    ids, first_indices = np.unique(item_stats["item"].to_numpy(), return_index=True)
    member_counts, flags, skip_masks, num_splits = (
        item_stats[name].to_numpy()[first_indices] for name in _ITEM_STAT_COLUMNS
    )

    results = [np.empty((len(_COUNT_COLUMNS), 0), np.int64)]
    for items, partners, pair_counts in (
        _iter_pair_counts(baskets, pa.array(ids)) if len(baskets) else ()
    ):
        flagged_counts = np.bitwise_count(flags[partners] & skip_masks[items])
        shared = pair_counts + flagged_counts
        is_split = num_splits[items] > 1
        selected = np.flatnonzero(
            (items != partners) & (is_split | (shared >= min_shared))
        )
        scores = shared[selected].astype(float) ** 2 / member_counts[partners[selected]]
        selected = selected[np.lexsort((-scores, items[selected]))]
        selected = selected[
            is_split[selected]
            | (
                np.arange(len(selected))
                - np.searchsorted(items[selected], items[selected])
                < k
            )
        ]
        items = items[selected]
        partners = partners[selected]
        columns = (
            ids[items],
            ids[partners],
            member_counts[items],
            member_counts[partners],
            pair_counts[selected],
            flagged_counts[selected],
        )
        results.append(np.array(columns, dtype=np.int64))
    return pa.table(list(np.hstack(results)), _COUNT_COLUMNS)


def _iter_pair_counts(
    baskets: pa.Table, ids: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield item and partner indices into ``ids`` with their pair counts, in sorted chunks of owned items."""
    entries, owned = (
        pc.index_in(pc.list_flatten(baskets[name]), ids).to_numpy()
        for name in ("item", "owned")
    )
    sizes, owned_sizes = (
        pc.list_value_length(baskets[name]).to_numpy() for name in ("item", "owned")
    )
    end_offsets = np.cumsum(sizes)
    order = np.argsort(owned)
    owned = owned[order]
    basket_rows = np.repeat(np.arange(len(baskets), dtype=np.int32), owned_sizes)[order]
    chunk_ids = np.cumsum(np.bincount(owned, sizes[basket_rows])) // _PAIRS_PER_STEP
    split_points = np.searchsorted(owned, np.flatnonzero(np.diff(chunk_ids)) + 1)
    for items, rows in zip(
        np.split(owned, split_points), np.split(basket_rows, split_points)
    ):
        offsets = np.repeat(end_offsets[rows] - np.cumsum(sizes[rows]), sizes[rows])
        pair_keys = (
            np.repeat(items.astype(np.int64) << 32, sizes[rows])
            | entries[offsets + np.arange(len(offsets))]
        )
        pair_keys, pair_counts = np.unique(pair_keys, return_counts=True)
        yield pair_keys >> 32, pair_keys & (2**32 - 1), pair_counts


register_pickle_by_value(__name__)
