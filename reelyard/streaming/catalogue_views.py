"""Streaming jobs that incrementally update catalogue aggregates as records are re-scraped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelyard.catalogue.cleaning import (
    BLOCKED_IDS,
    UNKNOWN_PLACEHOLDERS,
    filter_valid_movies,
)
from reelyard.catalogue.reports import count_weighted_genres
from reelyard.catalogue.updates import UPDATE_ORDER
from reelyard.operators.rows import exclude_ids, fill_empty_lists
from reelyard.sources.store import Draft, TableStore
from reelyard.streaming.runner import stream_into_store

COUNTED_RECORDS_TABLE = "counted_records"
GENRE_COUNTS_TABLE = "genre_counts"


def track_genre_counts(
    updates: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the movie count per genre, using only the latest record for each id.

    When an id's record changes, its old genres are retracted and its new ones added; unchanged ids are not
    recounted.
    """
    latest_record = F.max(F.struct(*UPDATE_ORDER, *UNKNOWN_PLACEHOLDERS)).alias(
        "newest"
    )
    latest_df = (
        exclude_ids(updates, BLOCKED_IDS)
        .groupBy("id")
        .agg(latest_record)
        .select("id", "newest.*")
    )
    return stream_into_store(latest_df, store, _update_genre_counts, interval)


def _update_genre_counts(draft: Draft, changed: DataFrame) -> None:
    if COUNTED_RECORDS_TABLE not in draft:
        draft.write(
            GENRE_COUNTS_TABLE,
            count_weighted_genres(
                _clean_movie_records(draft.write(COUNTED_RECORDS_TABLE, changed))
            ),
        )
        return
    previous_df = draft.read(COUNTED_RECORDS_TABLE)
    changed = draft.replace(COUNTED_RECORDS_TABLE, changed, ["id"])
    superseded_df = previous_df.join(changed, "id", "left_semi")
    delta_df = changed.withColumn("sign", F.lit(1)).unionByName(
        superseded_df.withColumn("sign", F.lit(-1))
    )
    partial_counts_df = draft.read(GENRE_COUNTS_TABLE).unionByName(
        count_weighted_genres(_clean_movie_records(delta_df), F.col("sign"))
    )
    counts_df = partial_counts_df.groupBy("genre").agg(
        F.sum("movie_count").alias("movie_count")
    )
    draft.write(GENRE_COUNTS_TABLE, counts_df.filter(F.col("movie_count") > 0))


def _clean_movie_records(records: DataFrame) -> DataFrame:
    return fill_empty_lists(filter_valid_movies(records), UNKNOWN_PLACEHOLDERS)
