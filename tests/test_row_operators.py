import pytest
from pyspark.sql import functions as F

from reelyard.operators import duplicates, nested
from reelyard.operators import rows as steps
from tests.helpers import NAN, assert_same_rows, get_physical_plan, collect_rows, table


@pytest.mark.parametrize(
    "blocked, kept", [([11], [12]), (["11", "junk"], [12]), ([], [11, 12])]
)
def test_exclude_ids_also_drops_null_ids(spark, blocked, kept):
    assert collect_rows(
        steps.exclude_ids(table(spark, "id bigint", zip([11, 12, None])), blocked)
    ) == list(zip(kept))


def test_fill_empty_lists_replaces_only_exact_matches(spark):
    df = table(spark, "x string", zip(["[]", "[ ]", None]))
    assert collect_rows(steps.fill_empty_lists(df, {"x": "?"})) == [
        ("?",),
        ("[ ]",),
        (None,),
    ]


def test_require_columns_keeps_nan_but_complete_cases_drops_it(spark):
    df = table(spark, "a double, b string", [(1.0, None), (NAN, "x"), (None, "y")])
    assert steps.require_columns(df, ["a"]).count() == 2
    assert collect_rows(steps.complete_cases(df, ["a"])) == [(1.0,)]


def test_coerce_types_accepts_any_numeric_input_type(spark):
    df = table(spark, "a double, b string, c int", [(2.5e9, "/bad.jpg", 3)])
    assert collect_rows(
        steps.coerce_types(df, {"a": "bigint", "b": "bigint", "c": "float"})
    ) == [(2_500_000_000, None, 3.0)]
    with pytest.raises(ValueError):
        steps.coerce_types(df, {"a": "binary"})


def test_rename_columns_allows_swaps_but_rejects_collisions_and_unknown_columns(spark):
    df = table(spark, "a int, b int", [(1, 2)])
    assert steps.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    for mapping in ({"a": "B"}, {"c": "d"}):
        with pytest.raises(ValueError):
            steps.rename_columns(df, mapping)


def test_duplicate_detection_treats_nulls_as_equal(spark):
    df = table(
        spark,
        "k string, v int",
        [("a", 3), ("a", None), ("a", 2), (None, 1), (None, 1), ("", 5)],
    )
    assert_same_rows(duplicates.find_duplicate_groups(df, ["k"]), [("a", 3), (None, 2)])
    assert collect_rows(duplicates.count_duplicate_rows(df, ["k"])) == [(2, 5)]
    assert_same_rows(
        duplicates.deduplicate(df, ["k"], ["v"]), [("a", 2), (None, 1), ("", 5)]
    )
    assert collect_rows(
        duplicates.count_duplicate_rows(duplicates.deduplicate(df, ["k"]), ["k"])
    ) == [(0, None)]


def test_deduplicate_reduces_groups_before_shuffle(spark):
    plan = get_physical_plan(
        duplicates.deduplicate(
            spark.range(9).withColumn("k", F.col("id") % 2), ["k"], ["id"]
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_pivot_map_sorts_keys_and_preserves_special_characters(spark):
    map_df = nested.parse_json_map(
        table(spark, "t string", zip(["{'b': 1}", "{'a.`x': 'y'}", None])), "t", "m"
    )
    pivoted_df = nested.pivot_map(map_df, "m").drop("t")
    assert pivoted_df.columns == ["a.`x", "b"]
    assert collect_rows(pivoted_df) == [(None, "1"), ("y", None), (None, None)]


def test_pivot_map_rejects_collisions_with_existing_columns(spark):
    map_df = nested.parse_json_map(table(spark, "t string", [("{'T': 1}",)]), "t", "m")
    with pytest.raises(ValueError, match="clash"):
        nested.pivot_map(map_df, "m")
    assert nested.pivot_map(map_df, "m", allow_clashes=True).columns == ["t", "T_"]


def test_pivot_map_disambiguates_keys_that_differ_only_in_case(spark):
    map_df = nested.parse_json_map(
        table(spark, "t string", [("{'a': 1, 'A': 2}",)]), "t", "m"
    )
    assert nested.pivot_map(map_df, "m").drop("t").first().asDict() == {
        "A_": "2",
        "a": "1",
    }


def test_discover_map_keys_enforces_max_keys(spark):
    map_df = spark.range(5).select(
        F.create_map(F.col("id").cast("string"), "id").alias("m")
    )
    with pytest.raises(ValueError, match="more than 4"):
        nested.discover_map_keys(map_df, "m", max_keys=4)


def test_explode_entities_parses_json_once(spark):
    parsed_df = nested.parse_json_array(
        spark.range(3).selectExpr("id", "string(id) AS t"), "t", ["name"], "e"
    )
    assert (
        get_physical_plan(nested.explode_entities(parsed_df, "e", ["id"])).count(
            "from_json"
        )
        == 1
    )
