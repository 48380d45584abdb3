"""Exact deduplication by block naming (Karp, Miller and Rosenberg, 1972), using only DataFrame functions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (``name``). Adjacent
pairs of ids are then assigned ids the same way, until each text is reduced to a single id. Ids come from comparing
values rather than hashing them, so a collision can never merge two texts. The text is shuffled once, and each later
level processes at most half as many small rows as the previous one.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.llm.documents import (
    DOC_KEY,
    build_document_key,
    get_doc_id,
    select_kept_documents,
    text_or_empty,
    join_decisions,
)
from reelyard.operators.combining import union_all
from reelyard.operators.joins import Salting, lookup_join
from reelyard.sources.scratch import materialize, materialize_result

BLOCK_BYTES = 2048

_SORT_BUCKETS = 2**20
_RANK_BITS = 40


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id`` (the largest id with identical text), ``group_size`` (the group's row count) and ``kept``.

    Null text is treated as empty. ``keep_id`` is null only if no row in the group has an id. Fully duplicated rows each
    count towards ``group_size`` and have the same ``kept`` value.
    """
    return join_decisions(docs, _compute_dedup_decisions(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return exactly one row per distinct text, keeping a row with the largest id."""
    return select_kept_documents(docs, _compute_dedup_decisions(docs, block_bytes))


def assign_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document key with its row count (``rows``) and an ``identity`` shared only by identical texts."""
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be positive, got {block_bytes}")
    blocks, finished = _blocks(docs, block_bytes), []
    for level in count():
        block_ids = materialize(_assign_value_ids(blocks), "block-names")
        identity = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        finished.append(block_ids.filter("last = 0").select(DOC_KEY, identity, "rows"))
        unfinished = block_ids.filter("last > 0")
        if unfinished.isEmpty():
            return (
                union_all(finished)
                .groupBy(DOC_KEY, "identity")
                .agg(F.sum("rows").alias("rows"))
            )
        blocks = _pair_adjacent_blocks(unfinished)


def _compute_dedup_decisions(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = materialize_result(
        docs.sparkSession,
        lambda: assign_text_identities(docs, block_bytes),
        "identities",
    )
    doc_id = get_doc_id(F.col(DOC_KEY))
    groups = identities.groupBy("identity").agg(
        F.max(doc_id).alias("keep_id"), F.sum("rows").alias("group_size")
    )
    joined = lookup_join(identities, groups, "identity")
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    return materialize(
        joined.select(DOC_KEY, "rows", "keep_id", "group_size", is_kept),
        "exact-duplicates",
    )


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Split texts into blocks, each with a ``value`` and a ``position`` from 0 to ``last``. Empty text gives one empty block."""
    text_bytes = text_or_empty().cast("binary")
    last_position = (F.greatest(F.length(text_bytes) - 1, F.lit(0)) / size).cast("int")
    texts = docs.select(
        build_document_key(), text_bytes.alias("data"), last_position.alias("last")
    )
    blocks = texts.withColumn("position", F.explode(F.sequence(F.lit(0), "last")))
    value = F.substring("data", F.col("position") * size + 1, size)
    return blocks.select(
        DOC_KEY,
        "position",
        "last",
        F.lit(1).cast("bigint").alias("rows"),
        value.alias("value"),
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent block ids to form the next level's blocks. A trailing unpaired id is paired with null."""
    is_left = F.col("position") % 2 == 0
    pair = F.struct(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    parent_positions = [
        F.shiftright(name, 1).alias(name) for name in ("position", "last")
    ]
    return block_ids.groupBy(DOC_KEY, *parent_positions).agg(
        F.sum(F.when(is_left, F.col("rows"))).alias("rows"), pair.alias("value")
    )


def _assign_value_ids(blocks: DataFrame) -> DataFrame:
    """Replace each ``value`` with an integer id (``name``) built from its bucket and its dense rank in that bucket.

    Skewed buckets are salted across several tasks. Each task also receives one copy of every distinct value in the
    bucket, so all tasks compute the same ranks.
    """
    blocks = blocks.withColumn(
        "bucket", F.pmod(F.xxhash64("value"), F.lit(_SORT_BUCKETS))
    )
    salting = Salting.measure(blocks, "bucket")
    if salting.ways:
        hot_values = (
            blocks.filter(salting.is_hot()).select("bucket", "value").distinct()
        )
        blocks = salting.spread(blocks).unionByName(
            salting.replicate(hot_values), allowMissingColumns=True
        )
    rank = F.dense_rank().over(
        Window.partitionBy(*salting.join_columns).orderBy("value")
    )
    block_ids = blocks.select(
        DOC_KEY,
        "position",
        "last",
        "rows",
        (F.shiftleft("bucket", _RANK_BITS) + rank).alias("name"),
    )
    return block_ids.filter(F.col(DOC_KEY).isNotNull())
