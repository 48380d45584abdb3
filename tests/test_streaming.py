"""Test streaming restarts between input batches and after failures just before or after a commit."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StructType, TimestampNTZType
from reelyard.sessions import settings
from reelyard.sources import schemas
from reelyard.sources.catalog import scratch_database
from reelyard.sources.filesystem import SharedPath
from reelyard.sources.store import Snapshot, TableStore
from reelyard.streaming import catalogue_views, ingest, rating_views
from reelyard.streaming.runner import replay_as_stream, stream_into_store
from reelyard.warehouse.all_info import ALL_INFO_TABLE, join_all_info
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_catalogue_df,
    movie,
    make_ratings_df,
    collect_rows,
    table,
)

SECONDS_PER_DAY = 86_400


class StreamInputFolder:
    """A Parquet directory that tests append rows to and read as a streaming source."""

    def __init__(self, spark, base_dir, schema=schemas.RATINGS):
        self.spark = spark
        self.folder = str(base_dir / "inbox")
        self.schema = schema

    def deliver(self, rows):
        table(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def run_with_crash(start_query, crash_after_publish):
    """Run a streaming query, inject a failure before or after its next commit is published, then restart it."""
    original_publish = SharedPath.publish_text

    def failing_publish(path, text):
        if crash_after_publish:
            original_publish(path, text)
        raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated stop"
    ):
        patch.setattr(SharedPath, "publish_text", failing_publish)
        start_query().awaitTermination()
    start_query().awaitTermination()


def deliver_with_crashes(inbox, start_query, first_batch, second_batch):
    for rows, crash_after_publish in ((first_batch, False), (second_batch, True)):
        inbox.deliver(rows)
        run_with_crash(start_query, crash_after_publish)


@pytest.mark.parametrize("count, batches", [(0, 1), (1000, 3)])
def test_replay_emits_all_rows_in_micro_batches(spark, store, count, batches):
    stream_df = replay_as_stream(spark.range(count))
    stream_into_store(
        stream_df, store, lambda txn, batch_df: txn.append("t", batch_df)
    ).awaitTermination()
    assert_same_rows(store.read("t"), zip(range(count)))
    assert store.snapshot().version == batches
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_lost_checkpoint_raises_instead_of_skipping_rows(inbox, store):
    with store.commit() as txn:
        txn.properties["batch_id"] = 7
    inbox.deliver([(1, 1, 3.0, 0)])
    with pytest.raises(StreamingQueryException, match="holds batch 7"):
        ingest.validate_ratings(inbox.stream(), store).awaitTermination()


def test_each_rating_file_is_loaded_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with scratch_database(spark) as database:
        # Synthetic CSV files with malformed rows.
        files = {
            "a b.csv": "h\n1,2,3.5,4\n\n1,x,NaN\n",
            "c.csv": "h\n",
            "d.csv": "h\n1,2,4f,9,extra\n",
        }
        for name, text in files.items():
            (landing_dir / name).write_text(text)
            stream_df = ingest.watch_rating_files(spark, str(landing_dir))
            ingest.load_into_table(
                stream_df, f"{database}.ratings", str(tmp_path / "progress")
            ).awaitTermination()
        totals_df = ingest.totals_per_file(spark.table("ratings"))
    assert_same_rows(totals_df, [("a b.csv", 2, 1, 3.5, 4), ("d.csv", 1, 0, 0.0, 9)])


def test_validation_deduplicates_rows_regardless_of_lateness(inbox, store):
    def start_query():
        return ingest.validate_ratings(inbox.stream(), store)

    old = (1, 1, 3.0, 0)
    new = (1, 1, 3.0, 10**10)
    late = (1, 1, 3.5, 0)
    off_scale = (1, 1, 3.75, 5)
    deliver_with_crashes(
        inbox, start_query, [old, old, new, off_scale], [old, late, late, off_scale]
    )
    inbox.deliver([(None, 1, NAN, 5), (1, 1, 3.0, None)])
    start_query().awaitTermination()
    assert_same_rows(store.read(ingest.CLEAN_RATINGS_TABLE), [old, new, late])
    expected_reasons = [
        "rating_off_scale",
        "rating_off_scale",
        "missing_userid",
        "missing_timestamp",
    ]
    assert_same_rows(
        store.read(ingest.QUARANTINE).select("reason"), zip(expected_reasons)
    )


def test_late_rating_deduplication_scans_only_its_event_date(inbox, store, monkeypatch):
    existing_rows = [
        (user_id, 1, 3.0, day * SECONDS_PER_DAY)
        for day in range(30)
        for user_id in range(10)
    ]
    inbox.deliver(existing_rows)
    ingest.validate_ratings(inbox.stream(), store).awaitTermination()

    read, scans = Snapshot.read, []
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args, **kwargs: scans.append(read(*args, **kwargs)) or scans[-1],
    )
    new_rows = [(user_id, 2, 3.0, 29 * SECONDS_PER_DAY) for user_id in range(200)]
    inbox.deliver([*new_rows, existing_rows[0]])
    ingest.validate_ratings(inbox.stream(), store).awaitTermination()
    assert [scan.count() for scan in scans] == [10, 10]
    assert_same_rows(store.read(ingest.CLEAN_RATINGS_TABLE), existing_rows + new_rows)


def test_late_ratings_do_not_overwrite_newer_ratings(inbox, store):
    def start_query():
        return rating_views.track_latest_ratings(inbox.stream(), store)

    first = [(1, 1, 2.0, 50), (1, 2, 5.0, None), (2, 1, 1.0, 7), (3, 3, 3.0, 3)]
    deliver_with_crashes(
        inbox,
        start_query,
        first,
        [(1, 1, 5.0, 10), (1, 2, 1.0, -5), (2, 1, 1.5, 7), (1, 1, NAN, 99)],
    )
    inbox.deliver([(2, 1, 1.5, 7)])
    start_query().awaitTermination()
    expected = [
        (1, 1, 2.0, 50, 2),
        (1, 2, 1.0, -5, 2),
        (2, 1, 1.5, 7, 3),
        (3, 3, 3.0, 3, 1),
    ]
    assert_same_rows(store.read(rating_views.LATEST_RATINGS_TABLE), expected)
    assert not Path(store.folder, "_checkpoint", "state").exists()


def test_late_ratings_update_past_weekly_top_movies(inbox, store):
    first = [(1, item, 4.0, 4 * SECONDS_PER_DAY) for item in (1, 1, 2, 2, 3)] + [
        (1, 9, 1.0, 4 * SECONDS_PER_DAY - 1)
    ]
    late = [
        (2, 3, 1.0, 11 * SECONDS_PER_DAY - 1),
        (2, 3, 1.0, 5 * SECONDS_PER_DAY),
        (2, 3, 1.0, None),
    ]
    deliver_with_crashes(
        inbox,
        lambda: rating_views.track_weekly_top_movies(inbox.stream(), store, n=2),
        first,
        late,
    )
    week = date(1970, 1, 5)
    previous_week = date(1969, 12, 29)
    expected = [
        (week, 1, 3, 3, 2.0),
        (week, 2, 1, 2, 4.0),
        (previous_week, 1, 9, 1, 1.0),
    ]
    assert_same_rows(store.read(rating_views.WEEKLY_TOP_MOVIES_TABLE), expected)


def test_streaming_wide_table_matches_batch_join(spark, inbox, store):
    metadata = make_catalogue_df(spark, movie(1), movie(1, budget="5"), movie(2))
    credits = table(spark, schemas.CREDITS, [("a", "b", 1), ("c", None, 2)])
    first = [(1, 1, 3.0, 1), (1, 3, 3.0, 1)]
    second = [(1, 1, 3.0, 1), (None, 2, None, None)]
    deliver_with_crashes(
        inbox,
        lambda: ingest.extend_all_info(inbox.stream(), metadata, credits, store),
        first,
        second,
    )
    assert_same_rows(
        store.read(ALL_INFO_TABLE),
        join_all_info(metadata, make_ratings_df(spark, first + second), credits),
    )


def test_genre_counts_retract_superseded_records(spark, tmp_path, store):
    def update(update_id, day, movie_id, *genres, **overrides):
        record = movie(
            movie_id, genres=repr([{"name": genre} for genre in genres]), **overrides
        )
        return update_id, datetime(2023, 1, day), *record.values()

    envelope_schema = (
        StructType().add("update_id", LongType()).add("updated_at", TimestampNTZType())
    )
    inbox = StreamInputFolder(
        spark, tmp_path, StructType([*envelope_schema, *schemas.RAW_METADATA])
    )
    first = [
        update(1, 5, 1, "a", "a"),
        update(2, 5, 2, "b"),
        update(3, 5, 3, "c"),
        update(4, 5, 82663, "a"),
    ]
    second = [
        update(5, 4, 1, "late"),
        update(6, 5, 2, None),
        update(7, 6, 3, "c", production_countries=None),
    ]
    second += [first[1], update(8, 1, 4)]
    deliver_with_crashes(
        inbox,
        lambda: catalogue_views.track_genre_counts(inbox.stream(), store),
        first,
        second,
    )
    assert_same_rows(
        store.read(catalogue_views.GENRE_COUNTS_TABLE),
        [("a", 2), (None, 1), ("Unknown", 1)],
    )
