"""Tests for column expressions. The malformed inputs are synthetic."""

import hashlib
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FloatType, IntegerType, LongType, StructType

from reelyard.functions import epoch, nested_text, text_values
from reelyard.functions.columns import is_finite
from reelyard.functions.hashing import hash_fraction, assign_weighted_label
from reelyard.sessions import settings
from tests.helpers import INF, NAN, assert_same_rows, collect_rows, table


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_results(spark, expression, cases, input_type="string"):
    assert_same_rows(
        table(spark, f"x {input_type}", zip(cases)).select("x", expression),
        cases.items(),
    )


def test_to_whole_number_truncates_and_returns_null_on_overflow(
    spark, either_ansi_mode
):
    valid = {
        "12.75": 12,
        " 300 ": 300,
        "-0.9": 0,
        "+7": 7,
        "1.5e7": 15_000_000,
        "-19e-1": -1,
        "1e-999999999": 0,
    }
    boundary = {
        "9223372036854775807.9": 2**63 - 1,
        "0." + "9" * 50: 0,
        "9.223372036854775807e18": 2**63 - 1,
    }
    invalid = [
        "9223372036854775808",
        "9.3e18",
        "1e999999999",
        "",
        "NaN",
        "$2M",
        "1,500",
        ".5",
        "5.",
        "5\n",
        "4f",
        None,
    ]
    assert_expression_results(
        spark,
        text_values.to_whole_number("x"),
        valid | boundary | dict.fromkeys(invalid),
    )


def test_to_float_accepts_only_decimal_and_scientific_notation(spark, either_ansi_mode):
    invalid = ["NaN", "Infinity", "1d", "0x1p3", "3,25", "", None]
    assert_expression_results(
        spark,
        text_values.to_float("x"),
        {"0.25": 0.25, " 5e-1 ": 0.5} | dict.fromkeys(invalid),
    )


def test_to_date_accepts_only_valid_iso_dates(spark, either_ansi_mode):
    invalid = [
        "1994",
        "1994-1-5",
        "1994-02-30",
        "05/01/1994",
        "0000-01-01",
        " 1994-01-05",
        "1994-01-05T00",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        text_values.to_date("x"),
        {"2000-02-29": date(2000, 2, 29)} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (LongType(), {"+5": 5, "12.0": None, " 5": None, "٥": None}),
        (IntegerType(), {"2147483647": 2**31 - 1, "2147483648": None}),
        (FloatType(), {"NaN": NAN, "nan": None, " 2 ": 2.0, "\\N": None}),
        (BooleanType(), {"TRUE": True, "fAlse": False, "yes": None, "1": None}),
    ],
)
def test_cast_to_declared_type_returns_null_for_invalid_values(spark, data_type, cases):
    assert_expression_results(
        spark, text_values.cast_to_declared_type("x", data_type), cases
    )


def test_extract_names_parses_only_well_formed_object_arrays(spark):
    valid = {
        "[{'name': 'a'}, {}]": ["a", None],
        " [ ] ": [],
        "[{'name': None}]": [None],
        "[{'name': 1}]": ["1"],
    }
    malformed = [
        "[{'name': 'a'}, {'na",
        "[{'name': 'a'}",
        "{'name': 'a'}",
        "[{}] x",
        "[{}]}",
        "[None]",
        "[{}, 5]",
    ]
    malformed += ["4.3", "False", "None", "", None]
    malformed += [
        "[{'name': 'a'}], 'x': 1",
        "[{'name': 'a'}], [{}]",
        "[{'name': 'a'}]]",
        "[{'name': 'a'}], [{}]] x",
    ]
    assert_expression_results(
        spark, nested_text.extract_names("x"), valid | dict.fromkeys(malformed)
    )


def test_parse_entries_nulls_only_the_mistyped_field(spark):
    entries = nested_text.parse_entries("x", StructType.fromDDL("id int, name string"))
    assert_expression_results(
        spark,
        entries,
        {"[{'id': 'x', 'name': 'a'}, {'id': 2}]": [(None, "a"), (2, None)]},
    )


def test_extract_names_round_trips_python_literals(spark):
    rng = random.Random(1)
    tokens = [
        "'",
        '"',
        "\\",
        "\xa0",
        "\\xa0",
        "None",
        ": None,",
        "N",
        "\n",
        "\t",
        "{",
        "]",
        ",",
        " ",
        "é",
        "🎬",
    ]
    name_lists = [
        [rng.choice([None, "".join(rng.choices(tokens, k=5))]) for _ in range(4)]
        for _ in range(300)
    ]
    name_lists.append(["None'\\"] * 20_000)
    cases = {
        repr([{"id": None, "name": name} for name in names]): names
        for names in name_lists
    }
    assert_expression_results(spark, nested_text.extract_names("x"), cases)


def test_parse_object_returns_first_value_for_duplicate_key(spark):
    cases = {"{'k': 1, 'k': 2}": "1", "{'k': None, 'k': 2}": None}
    cases |= dict.fromkeys(
        [
            "{'K': 1}",
            "[{'k': 1}]",
            "{'k': 1} x",
            "{'k': 1}, 'p': '/p.jpg'",
            "{'k': 1}, {}",
        ]
    )
    assert_expression_results(spark, nested_text.parse_object("x")["k"], cases)


def test_parse_object_rejects_python_syntax_without_normalization(spark):
    cases = {"{'k': 'v'}": "v", "{'k': 'v', 'p': None}": None, r"{'k': '\xa0'}": None}
    assert_expression_results(
        spark, nested_text.parse_object("x", normalize=False)["k"], cases
    )


def test_calendar_fields_use_utc_and_are_null_when_out_of_range(
    spark, either_ansi_mode
):
    months = {
        0: "1970-01",
        1_483_228_799: "2016-12",
        1_483_228_800: "2017-01",
        253_402_300_799: "9999-12",
    }
    out_of_range = dict.fromkeys([-1, 253_402_300_800, 2**63 - 1, None])
    assert_expression_results(
        spark,
        epoch.format_year_month(epoch.to_utc_date("x")),
        months | out_of_range,
        "bigint",
    )
    week_starts = {1_483_315_199: date(2016, 12, 26), 1_483_315_200: date(2017, 1, 2)}
    assert_expression_results(spark, epoch.utc_week_start("x"), week_starts, "bigint")


def test_weighted_labels_match_md5_digest_thresholds(spark):
    def expected_label(key):
        digest = hashlib.md5(f"{key}:42".encode()).hexdigest()
        return "a" if digest < "999a" else "b" if digest < "cccd" else "c"

    labels = assign_weighted_label(hash_fraction(["id"], 42), {"a": 3, "b": 1, "c": 1})
    assert collect_rows(spark.range(-10, 200_000).select(labels)) == [
        (expected_label(key),) for key in range(-10, 200_000)
    ]


def test_assign_weighted_label_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        assign_weighted_label(F.lit(0.5), {"a": 2, "b": -1})


def test_is_finite_excludes_nan_and_infinities(spark):
    assert_expression_results(
        spark,
        is_finite("x"),
        {1.0: True, NAN: False, INF: False, -INF: False, None: None},
        "float",
    )
