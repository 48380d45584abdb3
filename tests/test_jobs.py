"""End-to-end tests for the batch jobs, including CLI invocation and reruns."""

import pytest

from reelyard import cli
from reelyard.duckdb_sql import load_sql
from reelyard.plans import catalogue_analysis, warehouse_build
from reelyard.sources import schemas
from reelyard.sources.catalog import (
    TableExistsError,
    drop_external_table,
    scratch_database,
)
from reelyard.sources.csv_files import export_csv_folders
from reelyard.sources.filesystem import SharedPath
from reelyard.sources.store import TableStore
from reelyard.sources.tables import read_datasets, read_table
from reelyard.warehouse import all_info
from reelyard.warehouse.queries import load_all_info_inputs
from tests.helpers import (
    INF,
    assert_matches_sql,
    assert_same_rows,
    make_catalogue_df,
    movie,
    get_physical_plan,
    make_ratings_df,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def csv_inputs(spark, small_data, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("csv"))
    export_csv_folders(spark, read_datasets(spark, small_data), csv_dir)
    return csv_dir


@pytest.fixture
def database(spark):
    with scratch_database(spark) as name:
        yield name


def test_analyse_catalogue_writes_all_reports_and_can_be_rerun(
    spark, small_data, csv_inputs, tmp_path, capsys
):
    first_run = catalogue_analysis.analyse_catalogue(spark, csv_inputs, str(tmp_path))
    cli.main(["analyse-catalogue", csv_inputs, str(tmp_path)])
    second_run = TableStore(spark, str(tmp_path)).snapshot()
    assert (first_run.version, second_run.version, len(second_run.names())) == (
        1,
        2,
        19,
    )
    assert "genre_counts" in capsys.readouterr().out
    for name in second_run.names():
        assert_matches_sql(
            second_run.read(name).drop("original_name"), load_sql(name), small_data
        )


def test_check_delivery_accepts_or_quarantines_every_row(
    spark, small_data, csv_inputs, tmp_path
):
    cli.main(["check-delivery", csv_inputs, str(tmp_path)])
    store = TableStore(spark, str(tmp_path))
    quarantine_counts = dict(
        collect_rows(store.read("quarantine").groupBy("dataset").count())
    )
    for name, source_df in read_datasets(spark, small_data).items():
        assert (
            store.read(name).count() + quarantine_counts.get(name, 0)
            == source_df.count()
        )


def test_warehouse_casts_match_direct_join(spark, database, tmp_path):
    raw_values = ["4f", ".5", "5.", "0x1p2", "Inf", "Infinity", "-NaN", "1e39", "2.5"]
    movie_ids = range(len(raw_values))
    datasets = {
        name: table(spark, schema, [])
        for name, schema in schemas.DECLARED_SCHEMAS.items()
    } | {
        "metadata": make_catalogue_df(
            spark,
            *(movie(n, popularity=raw_values[n], runtime=-INF) for n in movie_ids),
        ),
        "ratings": make_ratings_df(spark, [(1, n, INF, 1) for n in movie_ids]),
        "credits": table(spark, schemas.CREDITS, [("a\nb", "", n) for n in movie_ids]),
    }
    warehouse_df = warehouse_build.build_warehouse(
        spark, export_csv_folders(spark, datasets, str(tmp_path)), database
    )
    assert_same_rows(
        warehouse_df,
        all_info.join_all_info(
            datasets["metadata"], datasets["ratings"], datasets["credits"]
        ),
    )
    assert_same_rows(
        warehouse_df.select("id", "popularity"), enumerate([None] * 7 + [INF, 2.5])
    )


def test_warehouse_compresses_repeated_credits(spark, database, tmp_path):
    cast_text = str([{"id": n, "name": f"Person {n}"} for n in range(100)])
    datasets = {
        name: table(spark, schema, [])
        for name, schema in schemas.DECLARED_SCHEMAS.items()
    } | {
        "metadata": make_catalogue_df(spark, movie(1)),
        "ratings": make_ratings_df(spark, [(n, 1, 3.0, n) for n in range(2000)]),
        "credits": table(spark, schemas.CREDITS, [(cast_text, "[]", 1)]),
    }
    warehouse_df = warehouse_build.build_warehouse(
        spark, export_csv_folders(spark, datasets, str(tmp_path)), database
    )
    expected_lines = [
        (f',,[],1{"," * 11}3.0,{n},"{cast_text}",[]',) for n in range(2000)
    ]
    assert_same_rows(spark.read.text(warehouse_df.inputFiles()), expected_lines)
    assert (
        sum(SharedPath(spark, file).size() for file in warehouse_df.inputFiles())
        < 2000 * len(cast_text) / 20
    )


def test_load_rating_files_command_is_idempotent(
    spark, small_data, csv_inputs, database, tmp_path
):
    for _ in range(2):
        cli.main(
            [
                "load-rating-files",
                f"{csv_inputs}/ratings",
                f"{database}.ratings",
                str(tmp_path),
            ]
        )
    assert_same_rows(
        spark.table("ratings").drop("file_name"),
        read_table(spark, small_data, "ratings"),
    )


def test_refresh_is_incremental_idempotent_and_readable_without_shuffle(
    spark, odd_data, tmp_path, as_if_large
):
    store, (metadata, ratings, credits) = TableStore(
        spark, str(tmp_path)
    ), load_all_info_inputs(spark, odd_data)
    all_info.store_all_info(store, metadata, ratings, credits)
    updates = read_table(spark, odd_data, "metadata_updates")
    updated_id = (
        updates.join(store.read("all_info"), "id", "left_semi")
        .agg({"id": "max"})
        .first()[0]
    )
    for batch in (updates.filter(f"id = {updated_id}"), updates, updates):
        all_info.refresh_all_info(store, batch, ratings, credits)

    initial_files, single_update_files, refreshed_files, rerun_files = (
        set(store.snapshot(n).read("all_info").inputFiles()) for n in range(1, 5)
    )
    assert (
        0 < len(initial_files - single_update_files) < len(initial_files) / 2
        and refreshed_files == rerun_files
    )
    assert "Exchange" not in get_physical_plan(store.read("all_info"))
    assert_same_rows(
        store.read("all_info"),
        all_info.join_all_info(store.read("catalogue"), ratings, credits),
    )
