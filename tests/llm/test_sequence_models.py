from itertools import pairwise, product

import numpy as np
import pytest

from reelyard.llm.crf import compute_marginals
from reelyard.llm.viterbi import viterbi_decode


def reference_viterbi(scores, transitions):
    trellis = [scores[0]]
    for row in scores[1:]:
        trellis.append((trellis[-1][:, None] + transitions).max(axis=0) + row)
    path = [trellis.pop().argmax()]
    for best_scores in reversed(trellis):
        path.append((best_scores + transitions[:, path[-1]]).argmax())
    return path[::-1]


@pytest.mark.parametrize("spread, penalty", [(10, 3), (2, 500), (1, 1)])
def test_chunked_viterbi_matches_sequential_reference(spread, penalty):
    rng = np.random.default_rng(spread)
    bounds = [0, 1, 2, 96, 192, 200, 1500, 1536]
    scores = rng.integers(0, spread, (bounds[-1], 3))
    transitions = -rng.integers(0, penalty + 1, (3, 3)) * (1 - np.eye(3, dtype=int))
    expected = [
        label
        for start, end in pairwise(bounds)
        for label in reference_viterbi(scores[start:end], transitions)
    ]
    assert (
        viterbi_decode(
            scores.T, transitions, np.isin(np.arange(bounds[-1]), bounds)
        ).tolist()
        == expected
    )


def test_marginals_match_sum_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, False, True, False])
    tag_weights = np.zeros((6, 3))
    transition_weights = np.zeros((3, 3))
    for path in product(range(3), repeat=6):
        steps = [
            step
            for step, is_start in zip(pairwise(path), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[range(6), path].sum() + sum(transitions[step] for step in steps)
        )
        tag_weights[range(6), path] += weight
        np.add.at(transition_weights, tuple(zip(*steps)), weight)
    tag_marginals, transition_marginals = compute_marginals(
        scores, transitions, start_mask
    )
    assert np.allclose(
        tag_marginals, tag_weights / tag_weights[0].sum()
    ) and np.allclose(transition_marginals, transition_weights / tag_weights[0].sum())
