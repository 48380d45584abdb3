"""Tests for CSV files, lines and catalog tables. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructType

from reelyard.ratings.selection import load_ratings
from reelyard.sessions import settings
from reelyard.sources import catalog, schemas
from reelyard.sources.csv_files import (
    source_file_name,
    read_csv,
    read_records,
    restore_files,
    typed_records,
    write_csv,
)
from reelyard.sources.csv_records import assemble_records
from reelyard.sources.store import TableStore
from reelyard.streaming import ingest
from reelyard.warehouse import deliveries
from tests.helpers import (
    LARGE_DATA_CONF,
    INF,
    NAN,
    assert_same_rows,
    collect_rows,
    table,
)

LINES_SCHEMA = "line_id bigint, dataset string, file_name string, line string"
ID_TEXT_SCHEMA = StructType().add("id", LongType()).add("text", StringType())
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "NaN",
    "\\N",
    '"',
    '""',
    '",',
    "\\",
    '\\"',
]
EDGE_CASE_VALUES += [",", "\t", "\n", "a\r\nb", "#", "é" * 70_000]

SMALL_SPLITS_CONF = LARGE_DATA_CONF | {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture(params=[1, 40], ids=["one chunk", "many chunks"])
def either_chunking(request, spark):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": str(request.param)}
    ):
        yield


def generate_random_csv(seed, num_records):
    """Return random rows and the text of a CSV file containing them."""
    rng = random.Random(seed)
    characters = 'aé,"\n\\ '
    rows = [
        [str(n), "".join(rng.choices(characters, k=rng.randrange(1, 9)))]
        for n in range(num_records)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["id", "text"], [], *rows])
    return rows, buffer.getvalue()


def make_lines_df(spark, files):
    lines = [
        (name, line) for name, text in files.items() for line in text.split("\n")[:-1]
    ]
    return table(
        spark,
        LINES_SCHEMA,
        [(1000 * n, "d", name, line) for n, (name, line) in enumerate(lines)],
    ).repartition(5)


def write_input_folder(tmp_path, text):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b.csv").write_bytes(text.encode())
    return str(tmp_path / "in")


def test_read_csv_infers_types_and_preserves_quoted_text(spark, tmp_path):
    df = read_csv(spark, write_input_folder(tmp_path, 'Id,Text\n1,"a, ""b""\nc\\"\n'))
    assert df.dtypes == [("Id", "int"), ("Text", "string")] and collect_rows(df) == [
        (1, 'a, "b"\nc\\')
    ]


def test_inferred_schema_has_unique_column_names_and_strict_types(spark, tmp_path):
    df = read_csv(
        spark,
        write_input_folder(
            tmp_path,
            "a,A,,day,flag,none\n1,4f,2.5,1994-01-05,TRUE\n9999999999,3,1,,,,extra\n",
        ),
    )
    assert df.columns == ["a0", "A1", "_c2", "day", "flag", "none"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "double",
        "date",
        "boolean",
        "string",
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_field_does_not_affect_rest_of_record(spark, tmp_path, multiline):
    folder = write_input_folder(
        tmp_path, 'x,y\r\n12.0,\\N\r\n\r\n3\r\n4,"",extra\r\n"5"," a,b "\r\n#, \r\n'
    )
    expected = [(None, "\\N"), (3, None), (4, None), (5, " a,b "), (None, " ")]
    assert_same_rows(read_csv(spark, folder, ID_TEXT_SCHEMA, multiline), expected)


@pytest.mark.parametrize("split_bytes", ["128m", "30k"])
def test_csv_round_trip_is_lossless(spark, tmp_path, split_bytes):
    rows = [
        (a, b, x)
        for a in EDGE_CASE_VALUES
        for b, x in [("", NAN), (None, 1e-7), ("\r", -INF), ("b", None)]
    ]
    df = table(spark, "a string, b string, x float", rows)
    write_csv(df, str(tmp_path / "out"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(
            read_csv(spark, str(tmp_path / "out"), df.schema, lossless=True), df
        )


@pytest.mark.parametrize("columns", [["a"], ["a", "b"]])
def test_text_tables_round_trip_and_are_never_overwritten(spark, columns):
    df = table(
        spark,
        "a string, b string",
        [(a, b) for a in EDGE_CASE_VALUES for b in EDGE_CASE_VALUES[:-1]],
    ).select(columns)
    with catalog.scratch_database(spark):
        catalog.save_table(df, "saved")
        with pytest.raises(catalog.TableExistsError):
            catalog.save_table(df.limit(1), "saved")
        assert_same_rows(spark.table("saved"), df)
        assert spark.catalog.getTable("saved").tableType == "MANAGED"


def test_text_tables_are_plain_csv_without_header(spark):
    with catalog.scratch_database(spark):
        saved_df = catalog.save_table(
            table(spark, "a int, b string, c string, d string", [(1, None, "", "x,y")]),
            "saved",
        )
    assert collect_rows(spark.read.text(saved_df.inputFiles(), wholetext=True)) == [
        ('1,,"","x,y"\n',)
    ]


def test_external_tables_are_registered_once_and_keep_files_on_drop(spark, tmp_path):
    folder = write_input_folder(tmp_path, "h\n1,1994-01-05\nx,1994-1-5\n3,1994\n")
    schema = StructType().add("id", LongType()).add("day", DateType())
    original_database = spark.catalog.currentDatabase()
    with catalog.scratch_database(spark):
        catalog.register_external_table(spark, "days", schema, folder)
        catalog.register_external_table(spark, "days", ID_TEXT_SCHEMA, str(tmp_path))
        assert collect_rows(spark.table("days")) == [
            (1, date(1994, 1, 5)),
            (None, None),
            (3, None),
        ]
        catalog.drop_external_table(spark, "days")
        assert spark.catalog.listTables() == []
    assert (
        Path(folder, "a b.csv").exists()
        and spark.catalog.currentDatabase() == original_database
    )


def test_unquoted_tables_split_at_every_comma(spark, tmp_path):
    folder = write_input_folder(tmp_path, 'h\n1,"a, b"\nzz,\n3\n')
    with catalog.scratch_database(spark):
        unquoted_df = catalog.register_external_table(
            spark, "plain", ID_TEXT_SCHEMA, folder, quoted=False
        )
    assert collect_rows(unquoted_df) == [(1, '"a'), (None, None), (3, None)]


@pytest.mark.parametrize("quoted", [True, False])
def test_catalog_tables_parse_floats_strictly(spark, tmp_path, quoted):
    valid_cases = {"3.5": 3.5, " 2 ": 2.0, "NaN": NAN, "1e39": INF}
    cases = valid_cases | dict.fromkeys(
        ["4f", "3d", ".5", "5.", "0x1p2", "Inf", "Infinity", "-NaN", ""]
    )
    folder = write_input_folder(
        tmp_path, "h\n" + "".join(f"{n},1,{text},1\n" for n, text in enumerate(cases))
    )
    with catalog.scratch_database(spark):
        catalog.register_external_table(spark, "votes", schemas.RATINGS, folder, quoted)
        assert_same_rows(
            spark.table("votes").select("userid", "rating"), enumerate(cases.values())
        )
        assert_same_rows(
            load_ratings(spark, "votes").select("userid", "rating"),
            enumerate(valid_cases.values()),
        )


def test_batch_and_streaming_reads_keep_whitespace_only_lines(spark, tmp_path):
    folder = write_input_folder(tmp_path, "1,1,1,1\n" + "1,2,3.5,4\n  \n\n" * 50)
    expected = [(1, 2, 3.5, 4), (None, None, None, None)] * 50
    with catalog.scratch_database(spark) as database, settings(
        spark, SMALL_SPLITS_CONF
    ):
        assert_same_rows(
            catalog.register_external_table(spark, "votes", schemas.RATINGS, folder),
            expected,
        )
        stream_df = ingest.watch_rating_files(spark, folder)
        ingest.load_into_table(
            stream_df, f"{database}.loaded", str(tmp_path / "progress")
        ).awaitTermination()
        assert_same_rows(spark.table("loaded").drop("file_name"), expected)


def test_records_are_assembled_across_chunks(spark, either_chunking):
    (first_rows, first_text), (second_rows, second_text) = generate_random_csv(
        1, 200
    ), generate_random_csv(2, 30)
    records_df = assemble_records(
        make_lines_df(spark, {"a": first_text, "b": second_text})
    )
    expected = [
        (int(n), text, name, False)
        for name, rows in [("a", first_rows), ("b", second_rows)]
        for n, text in rows
    ]
    expected += [(None, "text", name, True) for name in "ab"]
    assert_same_rows(
        typed_records(records_df, ID_TEXT_SCHEMA, ["file_name", "is_header"]), expected
    )


@pytest.mark.parametrize("stray", ['12" single', '"never closed'])
@pytest.mark.parametrize(
    "splits", [{}, SMALL_SPLITS_CONF], ids=["one split", "many splits"]
)
def test_unbalanced_quote_does_not_consume_following_records(
    spark, tmp_path, stray, splits
):
    expected = [(n, stray if n == 2 else "b") for n in range(1000)]
    folder = write_input_folder(
        tmp_path, "h\n" + "".join(f"{n},{text}\n" for n, text in expected)
    )
    with settings(spark, splits):
        assert_same_rows(read_csv(spark, folder, ID_TEXT_SCHEMA), expected)


def test_record_boundaries_match_sequential_reader_with_misplaced_quotes(
    spark, either_chunking
):
    rng, files, expected = random.Random(5), {}, []
    for name in "abc":
        files[name] = "h\n" + "".join(rng.choices('a,""\n', k=1500)) + 'a"a\n'
        lines, start_line = files[name].split("\n")[:-1], 0
        for _ in (reader := csv.reader(f"{line}\n" for line in lines)):
            expected.append((name, "\n".join(lines[start_line : reader.line_num])))
            start_line = reader.line_num
    records_df = assemble_records(make_lines_df(spark, files))
    assert_same_rows(
        records_df.select("file_name", "record"), [row for row in expected if row[1]]
    )


def test_long_multiline_record_is_not_split(spark, tmp_path):
    long_text = "line\n" * 150_001 + "end"
    text = f'id,text\n1,"{long_text}"\n2,b\n'
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert_same_rows(
            read_csv(spark, write_input_folder(tmp_path, text), ID_TEXT_SCHEMA),
            [(1, long_text), (2, "b")],
        )
    inferred_df = deliveries.infer_schemas(
        assemble_records(make_lines_df(spark, {"f": text}))
    )
    assert_same_rows(
        inferred_df, [("d", 1, "id", "integer", 2), ("d", 2, "text", "string", 2)]
    )


def test_large_files_are_restored_as_parts_split_at_record_boundaries(
    spark, tmp_path, as_if_large
):
    rows, text = generate_random_csv(3, 300)
    lines_df = make_lines_df(spark, {"odd/name +%20.csv": text})
    folders = restore_files(lines_df, str(tmp_path / "files"), ["d", "absent"])
    restored_df = spark.read.text(folders["d"], recursiveFileLookup=True)
    assert len(restored_df.inputFiles()) > 3
    assert collect_rows(restored_df.select(source_file_name()).distinct()) == [
        ("odd/name +%20.csv",)
    ]
    assert_same_rows(
        read_csv(spark, folders["d"], ID_TEXT_SCHEMA),
        [(int(n), value) for n, value in rows],
    )
    assert collect_rows(read_csv(spark, folders["absent"], ID_TEXT_SCHEMA)) == []


def test_single_multiline_file_is_read_in_parallel(spark, tmp_path):
    rows, text = generate_random_csv(4, 400)
    folder = write_input_folder(tmp_path, text)
    expected = [(int(n), value) for n, value in rows]
    with settings(spark, SMALL_SPLITS_CONF), catalog.scratch_database(spark):
        records_df = read_records(spark, {"d": folder}).filter("NOT is_header")
        assert_same_rows(
            typed_records(records_df, ID_TEXT_SCHEMA, ["file_name"]),
            [(*row, "a b.csv") for row in expected],
        )
        external_df = catalog.register_external_table(
            spark, "texts", ID_TEXT_SCHEMA, folder
        )
        assert_same_rows(external_df, expected)
        assert_same_rows(external_df.filter("id = 7"), expected[7:8])
        assert external_df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_every_record_is_either_loaded_or_quarantined(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    lines_df = make_lines_df(
        spark, {"f": 'id,text\n1,"a\n\nb"\n,\n\n2\n3,a,b\n\\N,"x\ny"\n'}
    )
    deliveries.load_delivery(
        store,
        assemble_records(lines_df),
        {"d": ID_TEXT_SCHEMA, "empty": ID_TEXT_SCHEMA},
    )
    assert_same_rows(store.read("d"), [(1, "a\n\nb"), (None, None)])
    assert collect_rows(store.read("empty")) == []
    expected_quarantined = [
        ("d", "f", "too_few_fields", None, 1, "2"),
        ("d", "f", "too_many_fields", None, 3, "3,a,b"),
        ("d", "f", "bad_value", "id", 2, '\\N,"x\ny"'),
    ]
    assert_same_rows(store.read(deliveries.QUARANTINE), expected_quarantined)
