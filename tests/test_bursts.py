"""Tests for rating burst detection and the quarantine of suspicious ratings."""

from datetime import date

from reelyard import cli
from reelyard.ratings.bursts import (
    BURSTS_TABLE,
    SCREENED_TABLE,
    QUARANTINE_TABLE,
    find_bursts,
    screen_ratings,
)
from reelyard.ratings.selection import filter_usable_ratings
from reelyard.sources.store import TableStore
from reelyard.sources.tables import read_table, table_path
from tests.helpers import NAN, assert_same_rows, make_ratings_df

SECONDS_PER_DAY = 86_400


def make_rating_rows(movie_id, day, count):
    return [(user_id, movie_id, 3.0, day * SECONDS_PER_DAY) for user_id in range(count)]


def test_burst_baseline_is_exactly_the_previous_28_days(spark):
    at_threshold = make_rating_rows(1, 2, 28) + make_rating_rows(1, 30, 5)
    above_threshold = make_rating_rows(2, 2, 27) + make_rating_rows(2, 30, 5)
    outside_window = make_rating_rows(3, 1, 28) + make_rating_rows(3, 30, 5)
    below_min_count = make_rating_rows(4, 30, 4)
    bursts_df = find_bursts(
        make_ratings_df(
            spark, at_threshold + above_threshold + outside_window + below_min_count
        )
    )
    day = date(1970, 1, 31)
    assert_same_rows(
        bursts_df.filter(bursts_df.rating_day == day), [(2, day, 5, 27), (3, day, 5, 0)]
    )


def test_quarantines_only_burst_ratings_from_single_movie_accounts(
    spark, either_size, tmp_path
):
    suspicious_rows = [
        (1, 7, 5.0, 0),
        (1, 7, 5.0, 0),
        (2, 7, 5.0, SECONDS_PER_DAY - 1),
        (3, 7, 4.0, 9),
    ]
    valid_rows = [
        (4, 7, 1.0, 9),
        (4, 8, 2.0, None),
        (1, 7, 5.0, SECONDS_PER_DAY),
        (2, 7, 5.0, None),
        (2, 7, 5.0, -1),
    ]
    unusable_rows = [(3, 8, NAN, 9), (None, 7, 5.0, 9), (3, None, 5.0, 9)]
    outputs = screen_ratings(
        TableStore(spark, str(tmp_path)),
        make_ratings_df(spark, suspicious_rows + valid_rows + unusable_rows),
    )
    assert_same_rows(outputs.read(QUARANTINE_TABLE), suspicious_rows)
    assert_same_rows(outputs.read(SCREENED_TABLE), valid_rows)
    assert_same_rows(
        outputs.read(BURSTS_TABLE), [(7, date(1970, 1, 1), 5, 0, 4, 3, 4.0, 1.0)]
    )


def test_empty_ratings_produce_empty_tables(spark, tmp_path):
    outputs = screen_ratings(
        TableStore(spark, str(tmp_path)), make_ratings_df(spark, [])
    )
    assert [
        outputs.read(name).count()
        for name in (BURSTS_TABLE, SCREENED_TABLE, QUARANTINE_TABLE)
    ] == [0, 0, 0]


def test_cli_writes_each_usable_rating_exactly_once(spark, small_data, tmp_path):
    cli.main(
        [
            "screen-ratings",
            f"parquet.`{table_path(small_data, 'ratings')}`",
            str(tmp_path),
            "--min-ratings",
            "2",
        ]
    )
    screened_df, quarantined_df = map(
        TableStore(spark, str(tmp_path)).read, (SCREENED_TABLE, QUARANTINE_TABLE)
    )
    assert quarantined_df.count() > 0
    assert_same_rows(
        screened_df.union(quarantined_df),
        filter_usable_ratings(read_table(spark, small_data, "ratings")),
    )
