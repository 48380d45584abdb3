from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from reelyard.operators.blocked import BlockedTable
from reelyard.operators.joins import Salting, join_null_safe, lookup_join
from reelyard.sessions import settings
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, table


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 7, and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 500 + 2**33
    )
    return spark.range(6000, numPartitions=40).select(
        key.alias("key"), F.lit("same").alias("payload")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return table(
        spark,
        "key bigint, label string",
        [(7, "a"), (7, "b"), (2**33 + 1, "c"), (None, "d"), (9, "e")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(facts, lookup, either_size, how):
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_small_lookups_are_broadcast(facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(facts, lookup, "key")
    )


def test_large_lookups_shuffle_fact_table_once(facts, lookup, as_if_large):
    plan = get_physical_plan(
        lookup_join(facts, [lookup, lookup.toDF("key", "other")], "key")
    )
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_small_lookup_prefilters_facts_before_shuffle_join(spark, facts, lookup):
    large_lookup = spark.range(1000).selectExpr("id AS key", "-id AS other")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = lookup_join(facts, [large_lookup, lookup], "key")
        assert (
            "LeftSemi"
            in get_physical_plan(joined).split("Exchange hashpartitioning")[1]
        )
        assert_same_rows(joined, facts.join(large_lookup, "key").join(lookup, "key"))


def test_hot_and_null_keys_are_spread_across_partitions(facts, lookup, as_if_large):
    joined = lookup_join(facts, lookup.filter("label != 'b'"), "key", "left")
    assert (
        max(Counter(collect_rows(joined.select(F.spark_partition_id()))).values())
        < 6000 / 4
    )


def test_blocked_table_joins_without_reshuffle_and_splits_skewed_groups(
    spark, either_size
):
    facts = spark.range(3000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS `group`", "id % 50 AS key"
    )
    lookup = spark.range(45).selectExpr("id AS key", "-id AS value")
    with closing(BlockedTable(facts, "group", "key")) as blocked:
        joined = blocked.join(lookup)
        assert_same_rows(joined, facts.join(lookup, "key"))
        assert "Exchange" not in get_physical_plan(joined).split("InMemoryTableScan")[0]
        assert (
            max(Counter(collect_rows(joined.select(F.spark_partition_id()))).values())
            < 3000 / 4
        )


def test_uniform_keys_are_not_salted(spark):
    assert not Salting.measure(spark.range(1000), "id").ways
    assert not Salting.measure(spark.range(0), "id").ways


def test_lookup_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError):
        lookup_join(facts, lookup, "key", "full")


def test_null_safe_join_supports_self_join(lookup):
    assert collect_rows(
        join_null_safe(lookup, lookup.filter("label = 'd'"), ["key"], "left_semi")
    ) == [(None, "d")]


def test_salting_from_key_counts_matches_salting_from_rows(spark):
    facts = spark.range(3000).selectExpr("if(id < 1000, NULL, id) AS k")
    salting = Salting.of_counts(facts.groupBy("k").count(), "k", "count")
    assert salting == Salting.measure(facts, "k") and list(salting.ways.values()) == [6]
