"""SCD Type 2 history of the catalogue, and a point-in-time join from ratings to catalogue versions.

Versions are numbered with range-partitioned running totals, so no single task holds all updates or all ratings of one
movie, and a rating is never compared with every version of its movie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column
from reelyard.functions.epoch import ceil_to_epoch_seconds
from reelyard.operators.duplicates import deduplicate
from reelyard.operators.joins import join_null_safe, lookup_join
from reelyard.operators.ranking import top_per_group, with_running_total
from reelyard.ratings.selection import filter_usable_ratings
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.store import Snapshot, TableStore

HISTORY_TABLE = "catalogue_history"
VERSIONED_RATINGS_TABLE = "versioned_ratings"

_VERSION_COLUMNS = ("version", "update_id", "valid_from", "valid_to")


def publish_history(
    store: TableStore,
    raw: DataFrame,
    updates: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
) -> Snapshot:
    """Publish the catalogue history and the versioned ratings in a single commit."""
    with scratch_scope(), store.commit() as transaction:
        history = transaction.write(HISTORY_TABLE, build_version_history(raw, updates))
        transaction.write(
            VERSIONED_RATINGS_TABLE, join_ratings_to_versions(ratings, links, history)
        )
    return store.snapshot()


def summarize_versions(snapshot: Snapshot) -> DataFrame:
    """Return each stored version's validity interval, title, vote count and ``rating_count`` for that interval."""
    matched_ratings = snapshot.read(VERSIONED_RATINGS_TABLE).filter(
        F.col("version").isNotNull()
    )
    rating_counts = matched_ratings.groupBy("id", "version").agg(
        F.count("*").alias("rating_count")
    )
    history = snapshot.read(HISTORY_TABLE).select(
        "id", *_VERSION_COLUMNS, "title", "vote_count"
    )
    return history.join(rating_counts, ["id", "version"], "left").fillna(
        {"rating_count": 0}
    )


def build_version_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw catalogue columns for each ``version``, with ``update_id``, ``valid_from`` and ``valid_to``.

    Version 0 is the original row that sorts first for an id, and has a null ``valid_from``. Updates are numbered from 1
    in timestamp order, keeping the highest ``update_id`` on ties. No-op updates do not create a version, and rows with
    a null id are ignored.
    """
    has_id = F.col("id").isNotNull()
    valid_from = F.col("updated_at").cast("timestamp_ntz").alias("valid_from")
    update_rows = updates.filter(has_id).select(*raw.columns, "update_id", valid_from)
    update_rows = top_per_group(
        update_rows, ["id", "valid_from"], [F.desc("update_id")], 1, rank="_rank"
    ).drop("_rank")
    initial_rows = deduplicate(raw.filter(has_id), ["id"], raw.columns)
    records = materialize(
        update_rows.unionByName(initial_rows, allowMissingColumns=True), "records"
    )

    hashes = _add_version_number(
        records.select("id", "valid_from", _hash_record(raw).alias("digest"))
    )
    previous_hashes = hashes.select(
        "id", (F.col("version") + 1).alias("version"), "digest"
    )
    starts = _add_version_number(
        hashes.join(previous_hashes, previous_hashes.columns, "left_anti").select(
            "id", "valid_from"
        )
    )
    ends = starts.select(
        "id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    versions = join_null_safe(
        records, starts.join(ends, ["id", "version"], "left"), ["id", "valid_from"]
    )
    return versions.select(*raw.columns, *_VERSION_COLUMNS)


def join_ratings_to_versions(
    ratings: DataFrame, links: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each usable rating to its linked catalogue ``id`` and the ``version`` valid as of its timestamp.

    Both are null if the rating has no link. The version is also null if the timestamp is null or precedes the id's
    first record.
    """
    versions = history.select(
        "id", "version", ceil_to_epoch_seconds("valid_from").alias("second")
    )
    version_bounds = versions.groupBy("id").agg(
        F.min("version").alias("oldest"),
        F.max("version").alias("newest"),
        F.min("second").alias("first_change"),
        F.max("second").alias("last_change"),
    )
    id_mapping = links.select("movieid", F.col("tmdbid").alias("id")).dropna()
    movie_bounds = materialize(
        lookup_join(id_mapping, version_bounds, "id", "left"), "version-spans"
    )
    rating_events = filter_usable_ratings(ratings).select(
        "movieid", F.col("timestamp").alias("second"), F.struct("*").alias("vote")
    )
    rating_events = lookup_join(rating_events, movie_bounds, "movieid", "left")

    # Only ratings between a movie's first and last change need the sort-based as-of join.
    rated_at = F.col("second")
    is_in_range = (rated_at >= F.col("first_change")) & (
        rated_at < F.col("last_change")
    )
    initial_version = F.when(rated_at.isNotNull() & (F.col("oldest") == 0), 0)
    boundary_version = F.when(
        rated_at >= F.col("last_change"), F.col("newest")
    ).otherwise(initial_version)
    out_of_range_df = rating_events.filter(~is_in_range.eqNullSafe(True)).select(
        "vote", "id", boundary_version.alias("version")
    )
    in_range_df = _assign_rating_versions(
        rating_events.filter(is_in_range), versions.filter("version > 0")
    )
    return out_of_range_df.unionByName(in_range_df).select("vote.*", "id", "version")


def _assign_rating_versions(rating_events: DataFrame, changes: DataFrame) -> DataFrame:
    """Set each rating's ``version`` to the number of changes to its movie at or before its timestamp."""
    salt = F.xxhash64("vote.userid", F.spark_partition_id()).alias("spread")
    events = rating_events.select("id", "second", "vote", salt)
    events = events.unionByName(
        changes.select("id", "second"), allowMissingColumns=True
    )
    sort_order = ["second", F.asc_nulls_first("spread")]
    running_totals = with_running_total(
        events, ["id"], sort_order, F.col("vote").isNull().cast("int")
    )
    version = F.col("running_total").cast("int").alias("version")
    return running_totals.filter(F.col("vote").isNotNull()).select(
        "vote", "id", version
    )


def _add_version_number(records: DataFrame) -> DataFrame:
    """Add a ``version`` column per id: 0 for the original record, then 1, 2, ... for its updates."""
    running_totals = with_running_total(
        records, ["id"], ["valid_from"], F.col("valid_from").isNotNull().cast("int")
    )
    version = F.col("running_total").cast("int").alias("version")
    return materialize(running_totals.select(*records.columns, version), "versions")


def _hash_record(raw: DataFrame) -> Column:
    """Hash a record with SHA-256 so change detection can use narrow rows. Adding 0 normalizes -0.0 to 0.0."""
    values = [
        (as_column(name) + 0 if dtype in ("float", "double") else as_column(name))
        for name, dtype in raw.dtypes
    ]
    record = F.struct(*(value.alias(name) for value, name in zip(values, raw.columns)))
    return F.unhex(F.sha2(F.to_json(record), 256))
