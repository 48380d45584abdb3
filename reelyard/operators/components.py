"""Connected components, for clustering records that share identifiers directly or transitively.

Edges are rewritten until every component is a star centered on its minimum node, using the alternating
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Long chains therefore converge in few iterations, and the number of edges never grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.batches import register_pickle_by_value
from reelyard.operators.joins import lookup_join
from reelyard.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def cluster_by_shared_keys(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Cluster nodes connected by shared keys, returning ``cluster_id`` and ``cluster_size`` per distinct node.

    ``cluster_id`` is the minimum node in the cluster. Null keys create no edges. Each node is linked only to the
    minimum node with the same key, rather than to all of them.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    node_ranges = keyed_df.groupBy(key_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    shared_keys = materialize(
        node_ranges.filter(F.col("low") < F.col("high")).drop("high"), "shared-keys"
    )
    edges = lookup_join(keyed_df, shared_keys, key_col).select(
        F.col(node_col).alias("high"), "low"
    )
    components = connected_components(edges).toDF(node_col, "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )

    nodes = df.select(node_col).distinct().join(components, node_col, "left")
    nodes = nodes.withColumn("cluster_id", F.coalesce("cluster_id", node_col))
    nodes_with_size = lookup_join(
        nodes, cluster_sizes, "cluster_id", "left", keys_like=components
    )
    return nodes_with_size.select(
        node_col,
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given a two-column edge list of 64-bit ids.

    The minimum nodes themselves are omitted from the result.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _chunk_batches(batches, edges_per_chunk))

    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high > low")
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(contract_partition, "high bigint, low bigint"),
            "edges",
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges), "edges"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_size)
            buffer = table.slice(chunk_size).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace a chunk of edges with stars that preserve connectivity, acting as a map-side combiner."""
    nodes, endpoints = np.unique(
        [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots][is_leaf]})


register_pickle_by_value(__name__)
