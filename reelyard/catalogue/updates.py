"""Incremental upserts of later scrapes into the stored catalogue and its cleaned table.

An update is a full record for one id. The update with the highest ``updated_at``, then ``update_id``,
supersedes all other updates and the original rows. The stored catalogue tracks which update each row
came from, so upserts are idempotent and batches may arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.catalogue.cleaning import (
    MOVIE_DEDUP_KEYS,
    clean_movies,
    discover_collection_keys,
)
from reelyard.operators.joins import join_null_safe, lookup_join
from reelyard.operators.ranking import top_per_group
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.store import Draft, TableStore

CATALOGUE_TABLE = "catalogue"
CLEANED_TABLE = "clean_movies"

UPDATE_ORDER = ("updated_at", "update_id")

_COLLECTION_KEYS = "collection_keys"


def initialize_catalogue(
    store: TableStore, raw_df: DataFrame, max_keys: int | None = None
) -> None:
    """Publish the raw catalogue and its cleaned table as the baseline for incremental updates."""
    with store.commit() as draft:
        write_raw_catalogue(draft, raw_df)
        cleaned_df = draft.write(CLEANED_TABLE, clean_movies(raw_df, max_keys=max_keys))
        draft.properties[_COLLECTION_KEYS] = discover_collection_keys(cleaned_df)


def upsert_catalogue(
    store: TableStore, updates_df: DataFrame, max_keys: int | None = None
) -> None:
    """Upsert a batch of updates into both stored tables in a single commit.

    Only movies that match the old or new deduplication key of an updated id are cleaned again. This can restore
    a row with another id that was previously dropped as a duplicate. A batch that changes the set of collection
    keys changes the schema and triggers a full rebuild of the cleaned table. Exceeding ``max_keys``, if set,
    raises an error.
    """
    with scratch_scope(), store.commit() as draft:
        previous_df = draft.read(CATALOGUE_TABLE)
        applied_df = apply_updates(draft, updates_df)
        superseded_df = lookup_join(
            previous_df, applied_df.select("id"), "id", "left_semi"
        )
        affected_keys_df = (
            superseded_df.select(*MOVIE_DEDUP_KEYS)
            .unionByName(applied_df.select(*MOVIE_DEDUP_KEYS))
            .distinct()
        )
        affected_keys_df = materialize(affected_keys_df, "touched-movies")
        candidates_df = _get_matching_movie_rows(
            draft.read(CATALOGUE_TABLE).drop(*UPDATE_ORDER), affected_keys_df
        )
        stored_keys = draft.properties[_COLLECTION_KEYS]
        draft.replace(
            CLEANED_TABLE,
            clean_movies(materialize(candidates_df, "rivals"), keys=stored_keys),
            MOVIE_DEDUP_KEYS,
            of=affected_keys_df,
        )
        if (
            current_keys := discover_collection_keys(
                draft.read(CLEANED_TABLE), max_keys
            )
        ) != stored_keys:
            draft.write(
                CLEANED_TABLE,
                clean_movies(
                    draft.read(CATALOGUE_TABLE).drop(*UPDATE_ORDER), keys=current_keys
                ),
            )
            draft.properties[_COLLECTION_KEYS] = current_keys


def write_raw_catalogue(draft: Draft, raw_df: DataFrame) -> None:
    """Write the original rows with null version columns, so that any update supersedes them."""
    null_version_columns = {
        "updated_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }
    draft.write(CATALOGUE_TABLE, raw_df.withColumns(null_version_columns))


def apply_updates(draft: Draft, updates_df: DataFrame) -> DataFrame:
    """Replace the stored rows of every id that has a newer update, and return the new rows."""
    stored_df = draft.read(CATALOGUE_TABLE)
    updates_df = updates_df.filter(F.col("id").isNotNull()).withColumn(
        "updated_at", F.col("updated_at").cast("timestamp_ntz")
    )
    latest_df = top_per_group(
        updates_df, ["id"], [F.desc(name) for name in UPDATE_ORDER], 1
    ).select(stored_df.columns)
    stored_versions_df = stored_df.filter(F.col("update_id").isNotNull()).select(
        "id", F.struct(*UPDATE_ORDER).alias("held")
    )
    newer_df = latest_df.join(stored_versions_df, "id", "left").filter(
        F.col("held").isNull() | (F.struct(*UPDATE_ORDER) > F.col("held"))
    )
    return draft.replace(
        CATALOGUE_TABLE, newer_df.select(stored_df.columns), ["id"]
    ).drop(*UPDATE_ORDER)


def split_update_batches(updates_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an update log into batches of contiguous ``update_id`` ranges."""
    min_id, max_id = updates_df.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id - min_id + 1) * batch // num_batches
            for batch in range(num_batches + 1)
        }
    )
    return [
        updates_df.filter(F.col("update_id").between(start, end - 1))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _get_matching_movie_rows(
    catalogue_df: DataFrame, movie_keys_df: DataFrame
) -> DataFrame:
    """Return the rows matching the deduplication keys. The keys contain long strings, so prefilter on their hash."""
    key_hash = F.xxhash64(*MOVIE_DEDUP_KEYS).alias("_digest")
    candidates_df = lookup_join(
        catalogue_df.select("*", key_hash),
        movie_keys_df.select(key_hash),
        "_digest",
        "left_semi",
    )
    return join_null_safe(
        candidates_df.drop("_digest"), movie_keys_df, MOVIE_DEDUP_KEYS, "left_semi"
    )
