"""Streaming jobs that incrementally update rating aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelyard.functions.epoch import utc_week_start
from reelyard.operators.ranking import top_per_group
from reelyard.ratings.selection import (
    filter_dated_ratings,
    filter_usable_ratings,
    vote_ordering_key,
)
from reelyard.sources.scratch import materialize
from reelyard.sources.store import Draft, TableStore, hash_buckets
from reelyard.streaming.runner import stream_into_store

LATEST_RATINGS_TABLE = "latest_ratings"
WEEKLY_TOP_MOVIES_TABLE = "weekly_top_movies"


def track_latest_ratings(
    ratings: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating and the total ``vote_count`` for each user and movie.

    Votes are ordered by timestamp, with ties going to the higher rating, so a late row never overwrites a newer one.
    The stored table is the only state: each batch is merged into the hash buckets that it touches.
    """
    key_columns = ["userid", "movieid"]

    def get_latest_votes(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(key_columns).agg(
            F.max(vote_ordering_key()).alias("vote"),
            F.sum("vote_count").alias("vote_count"),
        )
        return latest_df.select(
            *key_columns, "vote.rating", "vote.timestamp", "vote_count"
        )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.merge(
            LATEST_RATINGS_TABLE,
            batch_df,
            get_latest_votes,
            hash_buckets(draft.spark, *key_columns),
        )

    votes_df = filter_usable_ratings(ratings).select(
        *key_columns, "rating", "timestamp", F.lit(1).cast("bigint").alias("vote_count")
    )
    return stream_into_store(votes_df, store, merge_batch, interval)


def track_weekly_top_movies(
    ratings: DataFrame, store: TableStore, n: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``n`` most-rated movies of each UTC week. A late row updates the week of its event time.

    Counts only increase, so a week's new top ``n`` comes from its previous top ``n`` and the top ``n`` changed movies.
    """
    key_columns = ["week_start", "movieid"]
    weekly_totals_df = (
        filter_dated_ratings(ratings)
        .groupBy(utc_week_start("timestamp").alias("week_start"), "movieid")
        .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating"))
    )

    def get_top_movies(df: DataFrame) -> DataFrame:
        top_df = top_per_group(
            df, ["week_start"], [F.desc("rating_count"), "movieid"], n
        )
        return top_df.select(
            "week_start", "rank", "movieid", "rating_count", "mean_rating"
        )

    def update_leaderboards(draft: Draft, candidates_df: DataFrame) -> None:
        if WEEKLY_TOP_MOVIES_TABLE in draft:
            batch_top_df = materialize(get_top_movies(candidates_df), "risers")
            stored_top_df = draft.read(WEEKLY_TOP_MOVIES_TABLE).join(
                batch_top_df, "week_start", "left_semi"
            )
            candidates_df = stored_top_df.join(
                batch_top_df, key_columns, "left_anti"
            ).unionByName(batch_top_df)
        draft.replace(
            WEEKLY_TOP_MOVIES_TABLE, get_top_movies(candidates_df), ["week_start"]
        )

    return stream_into_store(weekly_totals_df, store, update_leaderboards, interval)
