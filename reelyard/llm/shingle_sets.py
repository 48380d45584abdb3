"""Executor-side operations on word shingle sets: construction, min-max hashing and exact Jaccard verification.

Each set is stored as a binary value of sorted 64-bit shingle hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelyard.llm.text_batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_utf8_buffer,
)
from reelyard.operators.batches import register_pickle_by_value


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the distinct hashed shingles of ``shingle_size`` words for each text.

    A text with fewer words produces one shingle, and a text with no words produces none. Words are split on ASCII
    whitespace, and ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    # Zero-pad each text so that shingles never cross into the next text and short texts still fill one shingle.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()[is_word]],
        np.repeat(offsets[1:], shingle_size),
        0,
    )
    shingle_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        shingle_hashes = _splitmix64_finalize(
            shingle_hashes + padded[i : i + len(shingle_hashes)]
        )
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + shingle_size * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingle_sets = [
        (sorted_hashes := np.sort(shingle_hashes[start:end]))[
            run_start_mask(sorted_hashes)
        ]
        for start, end in zip(starts, ends)
    ]
    return to_binary_array(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )


def compute_min_max_signatures(shingle_sets: pa.Array, permutations: int) -> np.ndarray:
    """Return the minimum and maximum hash of each set under each permutation, with shape ``(permutations, 2, sets)``.

    Each value matches between two sets with probability equal to their Jaccard similarity, so one permutation yields
    two unbiased, slightly negatively correlated samples (Ji et al., "Min-Max Hash", 2013).
    """
    shingles, offsets = _unpack_shingle_sets(shingle_sets)
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    multipliers = (
        _splitmix64_finalize(np.arange(1, permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((permutations, 2, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(values)
    for signature, multiplier in zip(signatures, multipliers):
        np.multiply(values, multiplier, out=permuted)
        signature[:, non_empty] = np.minimum.reduceat(
            permuted, starts
        ), np.maximum.reduceat(permuted, starts)
    return signatures


def compute_lsh_buckets(
    shingle_sets: pa.Array, num_bands: int, permutations_per_band: int
) -> pa.Array:
    """Return one LSH bucket per band for each set. Sets share a bucket if all minima and maxima in the band match."""
    signatures = compute_min_max_signatures(
        shingle_sets, num_bands * permutations_per_band
    ).reshape(num_bands, -1, len(shingle_sets))
    buckets = np.arange(1, num_bands + 1, dtype=np.uint64)[:, None] << 32
    for row in range(signatures.shape[1]):
        buckets = _splitmix64_finalize(buckets + signatures[:, row])
    return to_list_array(
        buckets.T.ravel().view(np.int64), np.arange(len(shingle_sets) + 1) * num_bands
    )


def verify_candidate_pairs(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return ``node`` edges that connect all rows that share an LSH bucket and meet the Jaccard threshold.

    Pairs that are already connected, by ``component`` or by edges found in this call, are skipped. Rows with too few
    shared ``shingles`` to reach the threshold are pruned before comparison.
    """
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(nodes), -1)
    shingles, offsets = _unpack_shingle_sets(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(shingle_ids) > 1)[shingle_ids]
    in_current_row = np.zeros(shingle_ids.max() + 1, bool)
    shingle_ids = shingle_ids[is_shared]
    offsets = lengths_to_offsets(is_shared)[offsets]
    shared_counts = np.diff(offsets)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    eligible_rows = np.flatnonzero(
        meets_threshold(shared_counts, sizes + shared_counts)
    )
    eligible_rows = eligible_rows[
        np.argsort((sizes - shared_counts)[eligible_rows], kind="stable")
    ]
    edges = [np.empty((0, 2), np.int64)]
    for next_index, row in enumerate(eligible_rows[:-1], start=1):
        candidates = eligible_rows[next_index:]
        candidates = candidates[components[candidates] != components[row]]
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_counts[candidates], shared_counts[row]),
                sizes[candidates] + sizes[row],
            )
        ]
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_current_row[row_shingle_ids] = True
        in_intersection = in_current_row[
            shingle_ids[concat_ranges(offsets[candidates], shared_counts[candidates])]
        ]
        in_current_row[row_shingle_ids] = False
        overlap = np.add.reduceat(
            in_intersection,
            lengths_to_offsets(shared_counts[candidates])[:-1],
            dtype=np.int64,
        )
        matches = candidates[meets_threshold(overlap, sizes[candidates] + sizes[row])]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges.append(
            np.column_stack(
                [
                    np.full(len(matched_components), nodes[row]),
                    nodes[matches[first_indices]],
                ]
            )
        )
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.concatenate(edges).T), ["node", "other"])


def _unpack_shingle_sets(shingle_sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(shingle_sets)
    return data.view(np.uint64), offsets // 8


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


register_pickle_by_value(__name__)
