"""Tests for catalogue history (SCD Type 2) and the point-in-time join of ratings to versions."""

from datetime import datetime, timedelta

from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from reelyard import cli
from reelyard.catalogue.history import (
    HISTORY_TABLE,
    VERSIONED_RATINGS_TABLE,
    publish_history,
    summarize_versions,
)
from reelyard.duckdb_sql import load_sql
from reelyard.sources import schemas
from reelyard.sources.store import TableStore
from reelyard.sources.tables import table_path
from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    make_catalogue_df,
    movie,
    make_ratings_df,
    table,
)

UPDATE_HEADER_FIELDS = [
    StructField("update_id", LongType()),
    StructField("updated_at", TimestampNTZType()),
]
UPDATES_SCHEMA = StructType([*UPDATE_HEADER_FIELDS, *schemas.RAW_METADATA])


def timestamp_at(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def build_history_store(spark, store_dir, movies, updates, ratings, links):
    updates = table(
        spark,
        UPDATES_SCHEMA,
        [
            (update_id, timestamp_at(seconds), *record.values())
            for update_id, seconds, record in updates
        ],
    )
    links = table(spark, "movieid bigint, tmdbid bigint", links)
    store = TableStore(spark, str(store_dir))
    return publish_history(
        store,
        make_catalogue_df(spark, *movies),
        updates,
        make_ratings_df(spark, ratings),
        links,
    )


def test_builds_versions_and_joins_ratings_point_in_time(spark, tmp_path):
    record_a = movie(1, title="A", runtime=NAN, vote_average=0.0)
    record_b = movie(1, title="B")
    movies = [movie(1, title=None), record_b, record_a, movie(3), movie(None)]
    updates = [
        (9, 50, record_a | {"vote_average": -0.0}),
        (2, 100, movie(1, title="superseded")),
        (3, 100, record_b),
        (3, 100, record_b),
        (4, 150, record_b),
        (1, 200.5, record_a),
        (5, 100, movie(2)),
        (6, 100, movie(None)),
    ]
    # (movieid, timestamp, expected catalogue id, expected version)
    expected = [
        *[
            (10, timestamp, 1, version)
            for timestamp, version in [
                (-(2**63), 0),
                (99, 0),
                (100, 1),
                (200, 1),
                (201, 2),
            ]
        ],
        *[(10, 2**63 - 1, 1, 2), (10, None, 1, None), (11, 150, 1, 1), (11, 150, 1, 1)],
        *[(20, 99, 2, None), (20, 100, 2, 1), (30, 5, 3, 0)],
        *[(40, 5, 4, None), (50, 5, None, None), (60, 5, None, None)],
    ]
    ratings = [
        (1, movieid, 3.0, timestamp) for movieid, timestamp, _, _ in expected
    ] + [(1, 10, NAN, 5), (None, 10, 3.0, 5)]
    links = [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (50, None)]
    outputs = build_history_store(spark, tmp_path, movies, updates, ratings, links)

    assert_same_rows(
        outputs.read(HISTORY_TABLE).select(
            "id", "version", "update_id", "valid_from", "valid_to", "title"
        ),
        [
            (1, 0, None, None, timestamp_at(100), "A"),
            (1, 1, 3, timestamp_at(100), timestamp_at(200.5), "B"),
            (1, 2, 1, timestamp_at(200.5), None, "A"),
            (2, 1, 5, timestamp_at(100), None, "Movie 2"),
            (3, 0, None, None, None, "Movie 3"),
        ],
    )
    assert set(schemas.RAW_METADATA.names) < set(outputs.read(HISTORY_TABLE).columns)
    assert_same_rows(
        outputs.read(VERSIONED_RATINGS_TABLE).select(
            "movieid", "timestamp", "id", "version"
        ),
        expected,
    )


def test_history_is_correct_across_partitions(spark, as_if_large, tmp_path):
    updates = [(n, 10 * n, movie(1, vote_count=n // 2)) for n in range(400)]
    ratings = [(timestamp % 7, 1, 3.0, timestamp) for timestamp in range(0, 4000, 3)]
    outputs = build_history_store(spark, tmp_path, [], updates, ratings, [(1, 1)])
    assert_same_rows(
        outputs.read(HISTORY_TABLE).select("version", "update_id"),
        [(n + 1, 2 * n) for n in range(200)],
    )
    expected = [(timestamp, timestamp // 20 + 1) for *_, timestamp in ratings]
    assert_same_rows(
        outputs.read(VERSIONED_RATINGS_TABLE).select("timestamp", "version"), expected
    )


def test_empty_inputs_produce_empty_history(spark, tmp_path):
    assert (
        summarize_versions(build_history_store(spark, tmp_path, [], [], [], [])).count()
        == 0
    )


def test_build_history_command_publishes_history(spark, small_data, tmp_path):
    table_names = ("movies_metadata", "metadata_updates", "ratings", "links")
    cli.main(
        [
            "build-history",
            *(f"parquet.`{table_path(small_data, name)}`" for name in table_names),
            str(tmp_path),
        ]
    )
    summary = summarize_versions(TableStore(spark, str(tmp_path)).snapshot())
    assert_matches_sql(summary, load_sql("build_catalogue_history"), small_data)
