import random

import pytest

from reelyard.operators.components import cluster_by_shared_keys, connected_components
from tests.helpers import assert_same_rows, table


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(node, root) for node, root in labels.items() if node != root]


@pytest.mark.parametrize("edges_per_portion", [1, 10**6])
def test_components_match_reference_on_chains_hubs_and_random_graphs(
    spark, edges_per_portion
):
    rng = random.Random(1)
    chain = rng.sample(range(-(2**40), 2**40), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(1050, leaf) for leaf in range(1000, 1100)],
        (5000, 5000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), edges_per_portion
    )
    assert_same_rows(components_df, reference_connected_components(edges))


def test_clustering_is_transitive_and_ignores_null_keys(spark):
    id_key_pairs = [
        (3, "a"),
        (2, "a"),
        (2, "b"),
        (9, "b"),
        (9, "b"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    clusters_df = cluster_by_shared_keys(
        table(spark, "id bigint, key string", id_key_pairs), "id", "key"
    )
    assert_same_rows(
        clusters_df, [(2, 2, 3), (3, 2, 3), (9, 2, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )


def test_no_shared_keys_produces_singleton_cluster(spark):
    clusters_df = cluster_by_shared_keys(
        table(spark, "id bigint, key string", [(1, "a")]), "id", "key"
    )
    assert_same_rows(clusters_df, [(1, 1, 1)])
