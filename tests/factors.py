"""Brute-force checks for factor models and their top-k recommendation lists."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.helpers import collect_rows

Vectors = dict[int, np.ndarray]


def collect_vectors(factors: DataFrame) -> Vectors:
    vectors = {row.id: np.array(row.vector) for row in factors.collect()}
    assert len(vectors) == factors.count()
    return vectors


def solve_factor_vectors(
    ratings: list[tuple], fixed_vectors: Vectors, reg: float
) -> Vectors:
    """Run one ALS half-step: solve for each id's vector from (id, other id, rating), with the other side fixed."""
    samples = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        samples[entity_id].append((fixed_vectors[other_id], rating))
    solved_vectors = {}
    for entity_id, pairs in samples.items():
        x, y = map(np.array, zip(*pairs))
        solved_vectors[entity_id] = np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return solved_vectors


def assert_top_k_lists(
    top_k_df: DataFrame,
    query_vectors: Vectors,
    item_vectors: Vectors,
    is_allowed: Callable[[int, int], bool] = lambda query_id, item: True,
) -> None:
    """Assert that (query id, rank, item, score) rows list each query's top 10 allowed items, up to ties."""
    actual = defaultdict(list)
    for query_id, *entry in sorted(collect_rows(top_k_df)):
        actual[query_id].append(entry)
    assert set(actual) <= set(query_vectors)
    for query_id, vector in query_vectors.items():
        scores = {
            item: vector @ item_vector
            for item, item_vector in item_vectors.items()
            if is_allowed(query_id, item)
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in actual[query_id]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({item for _, item, _ in actual[query_id]}) == len(top_scores)
        assert [score for _, _, score in actual[query_id]] == pytest.approx(
            top_scores, abs=1e-5
        )
        assert [scores[item] for _, item, _ in actual[query_id]] == pytest.approx(
            top_scores, abs=1e-5
        )
