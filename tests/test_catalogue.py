"""Tests for cleaning, reports and upserts on hand-written catalogues."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelyard.catalogue import audits, cleaning, queries, reports, updates
from reelyard.operators.nested import CASE_SENSITIVE_CONF
from reelyard.sessions import settings
from reelyard.sources.store import Draft, TableStore
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_catalogue_df,
    movie,
    get_physical_plan,
    collect_rows,
    table,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def make_update_df(spark, update_id, day, record):
    updated_at = F.lit(datetime(2023, 1, day).isoformat()).cast("timestamp_ntz")
    return make_catalogue_df(spark, record).withColumns(
        {"update_id": F.lit(update_id).cast("bigint"), "updated_at": updated_at}
    )


def test_deduplication_keeps_lowest_id_then_lowest_raw_values(spark):
    duplicates = [movie(2, budget="0"), movie(1, budget=None), movie(1, budget="9")]
    duplicates += [
        movie(1, budget="10", runtime=runtime) for runtime in (None, NAN, 90.0)
    ]
    raw_df = make_catalogue_df(
        spark, *[record | {"title": "Same"} for record in duplicates]
    )
    assert collect_rows(
        cleaning.clean_movies(raw_df).select("id_ori", "budget", "runtime")
    ) == [(1, 10, 90.0)]


def test_every_raw_row_is_either_kept_or_rejected(spark, odd_data):
    raw_df = queries.raw_movies(spark, odd_data)
    assert_same_rows(
        cleaning.get_rejected_rows(raw_df)
        .drop("reason")
        .unionByName(cleaning.deduplicate_movies(raw_df)),
        raw_df,
    )


def test_nonstandard_collection_keys_become_columns(spark):
    raw_df = make_catalogue_df(
        spark,
        movie(
            1,
            belongs_to_collection="{'era': 1920, 'name': 'Saga', 'title': 'The Saga'}",
        ),
    )
    cleaned_df = cleaning.clean_movies(raw_df).select(
        "id", "name", "era", "title", "title_"
    )
    assert collect_rows(cleaned_df) == [(None, "Saga", "1920", "Movie 1", "The Saga")]


def test_collection_keys_are_unlimited_unless_max_keys_is_set(spark):
    collection = {f"k{n}": n for n in range(1001)}
    duplicate = movie(2, title="Movie 1", belongs_to_collection="{'of_a_duplicate': 1}")
    raw_df = make_catalogue_df(
        spark, movie(1, belongs_to_collection=repr(collection)), duplicate
    )
    cleaned_row = cleaning.clean_movies(raw_df).first().asDict()
    assert (
        all(cleaned_row[key] == str(n) for key, n in collection.items())
        and "of_a_duplicate" not in cleaned_row
    )
    with pytest.raises(ValueError, match="more than 1000"):
        cleaning.clean_movies(raw_df, max_keys=1000)


def test_widened_collections_are_stored_with_case_sensitive_keys(
    spark, store, tmp_path, monkeypatch
):
    raw_df = make_catalogue_df(
        spark, movie(1, belongs_to_collection="{'Name': 'A', 'name': 'a', 'ID': 5}")
    )
    raw_df.write.parquet(str(tmp_path / "movies_metadata.parquet"))
    monkeypatch.setattr(queries, "scratch_store", lambda *_: store)
    assert collect_rows(
        queries.widen_collection(spark, str(tmp_path)).select("id", "name")
    ) == [(None, "a")]
    with settings(spark, {CASE_SENSITIVE_CONF: "true"}):
        stored_df = store.read("collections").drop(*cleaning.RENAMED_COLUMNS.values())
        assert stored_df.first().asDict() == {"ID": "5", "Name": "A", "name": "a"}


def test_nested_text_with_trailing_key_is_reported_as_unparsable(spark):
    texts = {
        "genres": "[{'id': 1, 'name': 'Drama'}], 'x': 1",
        "belongs_to_collection": "{'name': 'A'}, 'p': '/p.jpg'",
    }
    unparsable_df = audits.find_unparsable_values(
        make_catalogue_df(spark, movie(1, **texts))
    )
    assert_same_rows(
        unparsable_df, [(column, text, 1) for column, text in texts.items()]
    )


@pytest.mark.parametrize(
    "columns",
    [("title",), ("budget", "id_ori"), ("name", "genres_value", "poster_path_ori")],
)
def test_select_cleaned_columns_matches_fully_cleaned_table(spark, odd_data, columns):
    raw_df = queries.raw_movies(spark, odd_data)
    assert_same_rows(
        cleaning.select_cleaned_columns(raw_df, *columns),
        cleaning.clean_movies(raw_df).select(*columns),
    )


def test_report_plan_prunes_columns_pushes_filters_and_avoids_python_udfs(
    spark, small_data
):
    plan = get_physical_plan(queries.top_budget(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "PushedFilters: [IsNotNull(" in plan
    assert not any(
        fragment in plan for fragment in ("tagline", "Python", "rangepartitioning")
    )


def test_count_reports_are_sorted(spark, small_data):
    years = [
        year for year, _ in collect_rows(queries.movies_per_year(spark, small_data))
    ]
    assert years == sorted(years)
    for query in (
        queries.genre_counts,
        queries.movies_per_country,
        queries.movies_per_collection,
    ):
        counts = [row.movie_count for row in query(spark, small_data).collect()]
        assert counts == sorted(counts, reverse=True)


def test_flops_require_positive_revenue_below_budget(spark):
    revenue_budget_pairs = [
        (None, 5),
        (0, 5),
        (3, 5),
        (3, None),
        (5, 5),
        (2**62, -(2**63)),
    ]
    schema = "id_ori bigint, original_title string, revenue bigint, budget bigint"
    movies_df = table(
        spark,
        schema,
        [
            (movie_id, None, *amounts)
            for movie_id, amounts in enumerate(revenue_budget_pairs)
        ],
    )
    assert [row.profit_loss for row in reports.with_profit(movies_df).collect()] == [
        -5,
        -5,
        -2,
        3,
        0,
        None,
    ]
    assert collect_rows(reports.top_flops(movies_df)) == [(1, 2, None, 3, 5, -2)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upserts_are_idempotent_and_order_independent(spark, store, order):
    updates.initialize_catalogue(
        store,
        make_catalogue_df(
            spark, movie(1, title="Twin"), movie(2, title="Twin"), movie(3), movie(9)
        ),
    )
    batches = [
        make_update_df(spark, 1, 9, movie(1, title="Renamed")).union(
            make_update_df(spark, 2, 5, movie(3, genres=None))
        ),
        make_update_df(spark, 3, 8, movie(1, title="Stale")).union(
            make_update_df(spark, 4, 8, movie(4, title="Movie 9"))
        ),
    ]
    for index in order:
        updates.upsert_catalogue(store, batches[index])
    expected = [(1, "Renamed"), (2, "Twin"), (4, "Movie 9")]
    assert_same_rows(
        store.read(updates.CLEANED_TABLE).select("id_ori", "title"), expected
    )


@pytest.mark.parametrize("stored_key, later_key", [("Part", "part"), ("part", "Part")])
def test_upsert_changing_collection_keys_matches_full_refresh(
    spark, store, stored_key, later_key
):
    unchanged, updated = (
        movie(n, belongs_to_collection=repr({key: n}))
        for n, key in [(1, stored_key), (2, later_key)]
    )
    updates.initialize_catalogue(
        store,
        make_catalogue_df(
            spark, unchanged, movie(2, belongs_to_collection="{'gone': 1}")
        ),
    )
    updates.upsert_catalogue(store, make_update_df(spark, 1, 1, updated))
    expected_df = cleaning.clean_movies(make_catalogue_df(spark, unchanged, updated))
    assert store.read(updates.CLEANED_TABLE).columns == expected_df.columns
    assert_same_rows(store.read(updates.CLEANED_TABLE), expected_df)


def test_failed_upsert_leaves_both_tables_unchanged(spark, store, monkeypatch):
    original_replace = Draft.replace

    def fail_on_cleaned_table(draft, name, *args, **kwargs):
        if name == updates.CLEANED_TABLE:
            raise OSError("simulated stop")
        return original_replace(draft, name, *args, **kwargs)

    updates.initialize_catalogue(store, make_catalogue_df(spark, movie(1)))
    monkeypatch.setattr(Draft, "replace", fail_on_cleaned_table)
    with pytest.raises(OSError):
        updates.upsert_catalogue(
            store, make_update_df(spark, 1, 1, movie(1, title="New"))
        )
    for name in (updates.CATALOGUE_TABLE, updates.CLEANED_TABLE):
        assert collect_rows(store.read(name).select("title")) == [("Movie 1",)]
