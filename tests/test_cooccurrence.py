"""Tests comparing co-occurrence results with a brute-force intersection of every pair of member sets."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from reelyard.operators import cooccurrence
from reelyard.operators.cooccurrence import top_cooccurring
from tests.helpers import assert_same_rows, collect_rows, table

SCHEMA = "member bigint, item bigint"
SMALL_LIMITS = {"entries_per_task": 150, "entries_per_basket": 8}


def brute_force_top_k(memberships, k, min_shared):
    members_by_item = defaultdict(set)
    for member, item in memberships:
        members_by_item[item].add(member)
    for item, members in members_by_item.items():
        shared_counts = {
            other: len(members & other_members)
            for other, other_members in members_by_item.items()
            if other != item
        }
        candidates = [
            (-Fraction(n * n, len(members_by_item[other])), other)
            for other, n in shared_counts.items()
            if n >= min_shared
        ]
        for rank, (_, other) in enumerate(sorted(candidates)[:k], 1):
            yield item, rank, other, shared_counts[other], shared_counts[
                other
            ] / math.sqrt(len(members) * len(members_by_item[other]))


@pytest.mark.parametrize(
    "min_shared, limits",
    [(3, {}), (3, SMALL_LIMITS), (1, SMALL_LIMITS)],
    ids=["in one piece", "split items and flagged members", "split items"],
)
def test_matches_brute_force_with_hot_item_and_heavy_members(spark, min_shared, limits):
    rng = random.Random(1)
    memberships = [(rng.randrange(80), 2**40 + rng.randrange(50)) for _ in range(500)]
    memberships += [(member, -7) for member in range(300)]
    memberships += [
        (member, 2**40 + item)
        for member in (1, 2, 3, 4)
        for item in range(60)
        if item % (member + 3)
    ]
    actual_df = top_cooccurring(
        table(spark, SCHEMA, [*memberships, (None, 1), (1, None)]),
        4,
        min_shared,
        **limits
    )
    assert_same_rows(actual_df, brute_force_top_k(memberships, 4, min_shared))


def test_heavy_members_with_different_items_avoid_quadratic_pair_counting(
    spark, monkeypatch
):
    original_deliver = cooccurrence._deliver_baskets
    basket_dfs = []
    monkeypatch.setattr(
        cooccurrence,
        "_deliver_baskets",
        lambda *args: basket_dfs.append(original_deliver(*args)) or basket_dfs[0],
    )
    rng = random.Random(2)
    heavy_rows = [
        (-member, item)
        for member in range(1, 6)
        for item in range(200 * member, 200 * member + 400)
    ]
    light_rows = [
        (member, rng.randrange(390, 420)) for member in range(100) for _ in range(4)
    ]
    actual_df = top_cooccurring(
        table(spark, SCHEMA, heavy_rows + light_rows), 4, 3, entries_per_basket=50
    )
    assert_same_rows(actual_df, brute_force_top_k(heavy_rows + light_rows, 4, 3))
    assert basket_dfs[0].selectExpr("sum(size(owned) * size(item))").first()[
        0
    ] <= 4 * len(light_rows)


def test_large_baskets_are_not_replicated_per_item(spark, monkeypatch):
    original_deliver = cooccurrence._deliver_baskets
    basket_dfs = []
    monkeypatch.setattr(
        cooccurrence,
        "_deliver_baskets",
        lambda *args: basket_dfs.append(original_deliver(*args)) or basket_dfs[0],
    )
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_STEP", 500)
    rng = random.Random(3)
    memberships = [
        (member, item) for member in range(10) for item in rng.sample(range(600), 200)
    ]
    actual_df = top_cooccurring(
        table(spark, SCHEMA, memberships), 4, 3, entries_per_task=2000
    )
    assert_same_rows(actual_df, brute_force_top_k(memberships, 4, 3))
    assert basket_dfs[0].selectExpr("sum(size(item))").first()[0] <= 20 * len(
        memberships
    )


def test_items_without_cooccurrences_produce_no_rows(spark):
    assert (
        collect_rows(
            top_cooccurring(table(spark, SCHEMA, [(1, 1), (2, 1), (3, 2)]), 10)
        )
        == []
    )
