"""Near-duplicate detection using min-max hashing and LSH, with every edge verified on the full shingle sets.

Identical texts are collapsed into one node. Nodes that share a signature band are candidates, but candidate pairs are
never materialized, because a single skewed bucket may contain a third of the corpus:

1. Nodes connected through shared buckets form clusters, which are partitioned into blocks of bounded size. Each task
   compares the nodes of a block with each other and with their hubs, the highest-degree nodes of their buckets. This
   resolves every cluster that fits in one block, and every larger group whose members are similar to its hub.
2. A bucket is unresolved only if it spans multiple blocks and multiple components. Members that share too few shingles
   with other components cannot gain an edge and are pruned. Remaining members outside the bucket's largest component
   are compared with the other members in tiles (pairs of blocks), so no candidate pair is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.documents import (
    DOC_KEY,
    build_document_key,
    get_doc_id,
    select_kept_documents,
    text_or_empty,
    join_decisions,
    join_texts,
)
from reelyard.llm.shingle_sets import (
    compute_lsh_buckets,
    verify_candidate_pairs,
    build_shingle_sets,
)
from reelyard.llm.sieve import sieve
from reelyard.llm.text_batches import to_list_array, apply_text_udf, to_utf8_buffer
from reelyard.operators.batches import register_pickle_by_value
from reelyard.operators.components import connected_components
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import with_running_total
from reelyard.sources.scratch import materialize, materialize_result

_HASH_BYTES = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate settings. Documents match if their ``shingle_words``-word shingles reach Jaccard ``similarity``.

    A pair with similarity s is missed with probability ``(1 - s ** (2 * permutations_per_band)) ** bands``: by default
    6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9. ``block_shingles`` limits memory per task and does not affect results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    permutations_per_band: int = 3
    block_shingles: int = 1_500_000

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, got {self.similarity}"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10**6)


def mark_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest document id in the connected component) and ``kept``.

    ``kept`` flags the first document of each component in corpus order, and is the same for duplicate rows. A text
    shorter than one shingle is treated as a single shingle. Null texts and texts without words never match.
    """
    return join_decisions(docs, _materialize_dedup_decisions(docs, resemblance))


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one row per connected component, keeping its first document."""
    return select_kept_documents(docs, _materialize_dedup_decisions(docs, resemblance))


def _materialize_dedup_decisions(
    docs: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    return materialize_result(
        docs.sparkSession,
        lambda: _compute_dedup_decisions(docs, resemblance),
        "near-duplicates",
    )


def _compute_dedup_decisions(docs: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    sketch = apply_text_udf(
        partial(_compute_sketches, resemblance),
        "n_shingles bigint, buckets array<bigint>",
    ).alias("sketch")
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    sketches = materialize(
        docs.select(build_document_key(), digest, sketch).select(
            DOC_KEY, "digest", "sketch.*"
        ),
        "sketches",
    )

    sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(DOC_KEY).alias(DOC_KEY), *sketch_aggs)
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    components = _find_duplicate_components(docs, nodes, resemblance)

    labelled_nodes = materialize(
        _join_component_labels(
            nodes.select("node", "digest", DOC_KEY), components, "component"
        ),
        "linked-texts",
    )
    canonical_docs = labelled_nodes.groupBy("component").agg(
        F.min(DOC_KEY).alias("leader")
    )
    canonical_by_digest = lookup_join(
        labelled_nodes, canonical_docs, "component"
    ).select("digest", "leader")
    documents = sketches.groupBy(DOC_KEY, "digest", "n_shingles").agg(
        F.count("*").alias("rows")
    )
    canonical_key = F.coalesce("leader", DOC_KEY)
    decisions = lookup_join(
        documents,
        canonical_by_digest,
        "digest",
        "left",
        keys_like=sketches.select("digest"),
    )
    is_kept = (canonical_key == F.col(DOC_KEY)).alias("kept")
    return decisions.select(
        DOC_KEY,
        "rows",
        "n_shingles",
        get_doc_id(canonical_key).alias("component_id"),
        is_kept,
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Return the connected components of the verified near-duplicate edges."""
    members = materialize(_find_shared_buckets(nodes), "bucket-members")
    member_hubs = materialize(_find_bucket_hubs(members), "hubs")
    clusters = connected_components(
        member_hubs.select("node", F.col("hub.node").alias("hub"))
    )
    hubs = _join_component_labels(
        member_hubs.groupBy("node").agg(F.max("hub")["node"].alias("hub")),
        clusters,
        "cluster",
    )

    candidates = materialize(
        nodes.select("node", DOC_KEY, "n_shingles").join(hubs, "node"), "candidates"
    )
    shingles_and_buckets = apply_text_udf(
        partial(_compute_shingles_and_buckets, resemblance),
        "shingles binary, buckets array<bigint>",
    ).alias("whole")
    shingle_sets = materialize(
        join_texts(candidates, docs)
        .select("node", shingles_and_buckets)
        .select("node", "whole.*"),
        "shingle-sets",
    )

    node_blocks = _in_blocks(candidates.drop(DOC_KEY), ["hub"], resemblance)
    tile_assignments = node_blocks.select(
        F.explode(F.array("node", "hub")).alias("node"), F.array("block").alias("tile")
    )
    edges = _verify_candidates(
        tile_assignments.distinct().withColumn("component", F.col("node")),
        shingle_sets,
        resemblance,
    )
    components = connected_components(edges)
    if node_blocks.filter("block.number > 0").isEmpty():
        return components
    members = _find_unresolved_buckets(
        members.join(
            _join_component_labels(node_blocks, components, "component"), "node"
        )
    )
    if (
        members.isEmpty()
        or (
            members := _prune_candidates(members, shingle_sets, resemblance.threshold)
        ).isEmpty()
    ):
        return components
    edges = _verify_candidates(
        _assign_remaining_tiles(members, resemblance), shingle_sets, resemblance
    )
    return connected_components(components.union(edges))


def _compute_shingles_and_buckets(
    resemblance: MinHashConfig, texts: pa.Array
) -> pa.StructArray:
    shingle_sets = build_shingle_sets(texts, resemblance.shingle_words)
    buckets = compute_lsh_buckets(
        shingle_sets, resemblance.bands, resemblance.permutations_per_band
    )
    return pa.StructArray.from_arrays([shingle_sets, buckets], ["shingles", "buckets"])


def _compute_sketches(resemblance: MinHashConfig, texts: pa.Array) -> pa.StructArray:
    shingle_sets, buckets = _compute_shingles_and_buckets(resemblance, texts).flatten()
    shingle_counts = pc.divide(pc.binary_length(shingle_sets), _HASH_BYTES).cast(
        pa.int64()
    )
    return pa.StructArray.from_arrays(
        [shingle_counts, buckets], ["n_shingles", "buckets"]
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the (``node``, ``bucket``) pairs of buckets with more than one member."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1").select("bucket"),
        "shared-buckets",
    )
    prefiltered, _ = sieve(members, shared_buckets, "bucket")
    return lookup_join(
        materialize(prefiltered, "likely-members"),
        shared_buckets,
        "bucket",
        "left_semi",
    )


def _find_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair each node with its buckets' hubs. A hub is the member in the most shared buckets, typically the original."""
    degrees = members.join(members.groupBy("node").count(), "node")
    hubs = degrees.groupBy("bucket").agg(F.max(F.struct("count", "node")).alias("hub"))
    return lookup_join(members, hubs, "bucket").select("node", "hub").distinct()


def _join_component_labels(
    nodes: DataFrame, components: DataFrame, label_column: str
) -> DataFrame:
    return nodes.join(components.toDF("node", label_column), "node", "left").withColumn(
        label_column, F.coalesce(label_column, "node")
    )


def _in_blocks(
    nodes: DataFrame, order_by: list[str], resemblance: MinHashConfig
) -> DataFrame:
    """Add a ``block`` column that partitions each cluster, sorted by ``order_by``, into blocks of bounded size."""
    weight = F.col("n_shingles") + resemblance.bands
    running_totals = with_running_total(nodes, ["cluster"], [*order_by, "node"], weight)
    block_number = F.floor(
        (F.col("running_total") - weight) / resemblance.block_shingles
    ).alias("number")
    return materialize(
        running_totals.select(
            *nodes.columns, F.struct("cluster", block_number).alias("block")
        ),
        "blocks",
    )


def _verify_candidates(
    tile_assignments: DataFrame, shingle_sets: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Group the nodes' shingle sets by assigned ``tile`` and return the verified edges within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return verify_candidate_pairs(resemblance.threshold, tile)

    tiles = lookup_join(
        materialize(tile_assignments, "visits"), shingle_sets, "node"
    ).groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node bigint, other bigint")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple blocks and components, with the bucket's ``smallest`` set size."""
    members = materialize(members.drop("smallest"), "members")
    is_unresolved = (
        _has_multiple_values("block") & _has_multiple_values("component")
    ).alias("is_open")
    buckets = members.groupBy("bucket").agg(
        is_unresolved, F.min("n_shingles").alias("smallest")
    )
    return materialize(
        lookup_join(members, buckets.filter("is_open").drop("is_open"), "bucket"),
        "open-buckets",
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members whose Jaccard upper bound is below the threshold.

    The bound assumes that a single other node contains every shingle the member shares with other components.
    """

    @F.arrow_udf("array<bigint>")
    def unpack_shingles(shingles: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(shingles)
        return to_list_array(data.view("int64"), offsets // _HASH_BYTES)

    member_sets = shingle_sets.join(
        members.select("node", "component").distinct(), "node"
    )
    node_shingles = materialize(
        member_sets.select(
            "node", "component", F.explode(unpack_shingles("shingles")).alias("shingle")
        ),
        "shingles",
    )
    cross_component_shingles = (
        node_shingles.groupBy("shingle")
        .agg(_has_multiple_values("component").alias("is_foreign"))
        .filter("is_foreign")
    )
    overlap_counts = (
        lookup_join(node_shingles, cross_component_shingles, "shingle", "left_semi")
        .groupBy("node")
        .agg(F.count("*").alias("overlap"))
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("overlap"), F.lit(0)
    )
    can_reach_threshold = (
        F.col("overlap") * threshold.denominator >= min_union_size * threshold.numerator
    )
    return _find_unresolved_buckets(
        members.join(overlap_counts, "node").filter(can_reach_threshold).drop("overlap")
    )


def _assign_remaining_tiles(
    members: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Assign tiles so that each outlier shares a tile with every other member of its bucket.

    Outliers are the members outside the bucket's largest component. Blocks are reassigned in order of component size,
    which packs the outliers into a small number of blocks.
    """
    nodes = materialize(
        members.select("node", "n_shingles", "cluster", "hub", "component").distinct(),
        "open-nodes",
    )
    nodes = lookup_join(nodes, nodes.groupBy("component").count(), "component")
    blocks = _in_blocks(nodes, ["count", "hub"], resemblance).select("node", "block")

    member_counts = members.groupBy("bucket", "component").count()
    largest_components = member_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    members = lookup_join(
        members.select("bucket", "node", "component"), largest_components, "bucket"
    ).join(blocks, "node")
    members = materialize(members, "open-members")
    is_outlier = F.col("component") != F.col("largest")

    def assign_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
        block_pairs = lookup_join(
            left,
            right.select("bucket", F.col("block").alias("host")).distinct(),
            "bucket",
        )
        return block_pairs.select(
            "node", "component", F.sort_array(F.array("block", "host")).alias("tile")
        )

    outliers = members.filter(is_outlier)
    return (
        assign_tiles(outliers, members)
        .union(assign_tiles(members.filter(~is_outlier), outliers))
        .distinct()
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


register_pickle_by_value(__name__)
