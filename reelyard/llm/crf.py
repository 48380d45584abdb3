"""A linear-chain conditional random field over categorical features (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from reelyard.llm.viterbi import viterbi_decode
from reelyard.operators.batches import register_pickle_by_value

# A categorical feature: (value per token, cardinality).
Feature = tuple[np.ndarray, int]

_LOG_PROB_SCALE = 1024
_LEARNING_RATE = 0.6


@dataclass(frozen=True)
class Crf:
    """CRF parameters, indexed as ``weights[feature][value, tag]`` and ``transitions[from, to]``."""

    weights: tuple[np.ndarray, ...]
    transitions: np.ndarray

    def scores(self, features: Iterable[Feature]) -> np.ndarray:
        """Compute the emission score for each token and tag by summing the weights of the token's feature values."""
        return sum(
            table.take(values, axis=0)
            for table, (values, _) in zip(self.weights, features, strict=True)
        )

    def decode(self, features: Iterable[Feature], start_mask: np.ndarray) -> np.ndarray:
        """Return the most likely tags by Viterbi decoding. ``start_mask`` marks the first token of each sequence."""
        scores, transitions = (
            np.rint(matrix * _LOG_PROB_SCALE)
            for matrix in (self.scores(features).T, self.transitions)
        )
        return viterbi_decode(scores, transitions, start_mask)


def fit_crf(
    features: Sequence[Feature],
    start_mask: np.ndarray,
    tags: np.ndarray,
    tag_count: int,
    epochs: int = 40,
    l2: float = 0.1,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with RMSProp-style gradient ascent."""
    weights = tuple(
        np.zeros((cardinality, tag_count), np.float32) for _, cardinality in features
    )
    model = Crf(weights, np.zeros((tag_count, tag_count)))
    observed = np.eye(tag_count)[tags]
    observed_transitions = (observed[:-1] * ~start_mask[1:, None]).T @ observed[1:]
    weights[0][:] = np.log((observed.sum(axis=0) + 1) / len(tags))
    parameters = [*weights, model.transitions]
    second_moments = [np.zeros(parameter.shape) for parameter in parameters]
    for epoch in range(epochs):
        expected, expected_transitions = compute_marginals(
            model.scores(features), model.transitions, start_mask
        )
        residuals = np.ascontiguousarray((observed - expected).T)
        grads = [
            np.stack(
                [np.bincount(values, row, cardinality) for row in residuals], axis=1
            )
            for values, cardinality in features
        ]
        for parameter, grad, second_moment in zip(
            parameters,
            [*grads, observed_transitions - expected_transitions],
            second_moments,
        ):
            grad -= l2 * parameter
            second_moment[:] = 0.8 * second_moment + grad**2
            parameter += (
                _LEARNING_RATE
                * (1 - epoch / epochs)
                * grad
                / np.sqrt(second_moment + 0.1)
            )
    return model


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    starts = np.flatnonzero(start_mask)
    lengths = np.diff(starts, append=len(start_mask))
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    exp_scores = np.exp(scores, dtype=float)
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / (matrix @ ones)

    forward = normalize_rows(exp_scores)
    backward = np.ones_like(exp_scores)
    expected_transitions = np.zeros_like(exp_transitions)
    for indices in indices_by_step:
        forward[indices] = normalize_rows(
            (forward[indices - 1] @ exp_transitions) * exp_scores[indices]
        )
    for indices in reversed(indices_by_step):
        prev_forward = forward[indices - 1]
        weighted_backward = exp_scores[indices] * backward[indices]
        weighted_backward /= (
            (prev_forward @ exp_transitions) * weighted_backward
        ) @ ones
        expected_transitions += exp_transitions * (prev_forward.T @ weighted_backward)
        backward[indices - 1] = weighted_backward @ exp_transitions.T
    return normalize_rows(forward * backward), expected_transitions


register_pickle_by_value(__name__)
