"""Batched Viterbi decoding for the language and secret taggers.

Sequences are concatenated and split into short chunks, which NumPy processes in parallel. Each chunk starts from a
guessed boundary state and is recomputed whenever its neighbour produces a different one, until convergence (Maleki
et al., 2014). Scores are integers, so the fixed point equals the sequential result exactly. It is usually reached
in two passes.
"""

from collections.abc import Callable

import numpy as np

from reelyard.operators.batches import register_pickle_by_value

_CHUNK_SIZE = 96


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the label of each step on its sequence's highest-scoring path. Ties resolve to the lower label.

    ``scores[label, step]`` and ``transitions[from, to]`` are integers. ``is_start`` marks each sequence's first step.
    """
    num_labels, num_steps = scores.shape
    num_chunks = num_steps // _CHUNK_SIZE + 1
    padding = num_chunks * _CHUNK_SIZE - num_steps
    scores = np.pad(scores.astype(np.int32), ((0, 0), (0, padding))).reshape(
        num_labels, num_chunks, _CHUNK_SIZE
    )
    scores = np.ascontiguousarray(scores.transpose(2, 0, 1))
    transitions = transitions.astype(np.int32)
    is_continuation = np.pad(~is_start, (0, padding + 1)).astype(np.int32)
    has_previous, has_next = (
        np.ascontiguousarray(mask.reshape(num_chunks, _CHUNK_SIZE).T)
        for mask in (is_continuation[:-1], is_continuation[1:])
    )
    trellis = np.empty_like(scores)
    path = np.empty((_CHUNK_SIZE, num_chunks), np.intp)

    def forward(chunk_ids: np.ndarray, best_scores: np.ndarray) -> np.ndarray:
        for step in range(_CHUNK_SIZE):
            incoming_scores = (best_scores[:, None] + transitions[:, :, None]).max(
                axis=0
            )
            best_scores = incoming_scores * has_previous[step, chunk_ids] + scores[
                step
            ].take(chunk_ids, axis=1)
            best_scores -= best_scores.max(axis=0)
            trellis[step][:, chunk_ids] = best_scores
        return best_scores

    def backward(chunk_ids: np.ndarray, next_labels: np.ndarray) -> np.ndarray:
        label = next_labels[0]
        for step in reversed(range(_CHUNK_SIZE)):
            outgoing_scores = (
                transitions.take(label, axis=1) * has_next[step, chunk_ids]
            )
            label = path[step, chunk_ids] = (
                trellis[step].take(chunk_ids, axis=1) + outgoing_scores
            ).argmax(axis=0)
        return label[None]

    _sweep_until_converged(
        forward, np.zeros((num_labels, num_chunks), np.int32), direction=1
    )
    _sweep_until_converged(backward, np.zeros((1, num_chunks), np.intp), direction=-1)
    return path.T.ravel()[:num_steps]


def _sweep_until_converged(
    sweep: Callable[[np.ndarray, np.ndarray], np.ndarray],
    inputs: np.ndarray,
    direction: int,
) -> None:
    """Run ``sweep`` over the chunks until each chunk's input state matches its neighbour's output state."""
    pending = np.arange(inputs.shape[1])
    while len(pending):
        outputs = sweep(pending, inputs.take(pending, axis=1))
        next_chunks = pending + direction
        in_bounds = (next_chunks >= 0) & (next_chunks < inputs.shape[1])
        outputs = outputs[:, in_bounds]
        next_chunks = next_chunks[in_bounds]
        pending = next_chunks[(outputs != inputs[:, next_chunks]).any(axis=0)]
        inputs[:, next_chunks] = outputs


register_pickle_by_value(__name__)
