"""Suffix-array search for all occurrences of many short patterns in a long sequence of positive integer symbols."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelyard.llm.text_batches import concat_ranges
from reelyard.operators.batches import register_pickle_by_value


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least their first ``depth`` symbols, zero-padded past the end.

    Uses a radix sort in which each digit packs as many symbols as fit in an integer alongside a position.
    """
    is_used = np.bincount(symbols) > 0
    is_used[0] = True
    ranks = (np.cumsum(is_used) - 1)[symbols]
    size = len(symbols)
    rank_bits = max(int(ranks.max()).bit_length(), 1)
    position_bits = size.bit_length()
    symbols_per_digit = (63 - position_bits) // rank_bits
    padded = np.pad(ranks, (0, depth + symbols_per_digit))
    digits = np.zeros(size + depth, np.int64)
    for offset in range(symbols_per_digit):
        digits <<= rank_bits
        digits |= padded[offset : offset + len(digits)]
    digits <<= position_bits
    order = positions = np.arange(size)
    for offset in reversed(range(0, depth, symbols_per_digit)):
        order = order[
            np.sort(digits[offset:][order] | positions) & (2**position_bits - 1)
        ]
    return order


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every match. Patterns are zero-padded rows of symbols."""
    depth = patterns.shape[1]
    suffix_array = build_suffix_array(symbols, depth)
    suffixes = sliding_window_view(np.pad(symbols, (0, depth)).astype(">u4"), depth)

    def lower_bound(queries: np.ndarray) -> np.ndarray:
        """Count the suffixes less than each query by binary search. Big-endian rows can be compared as bytes."""
        keys = queries.astype(">u4").view(f"S{4 * depth}").ravel()
        low = np.zeros(len(queries), np.intp)
        for bit in reversed(range(len(suffix_array).bit_length())):
            probe = np.minimum(low + 2**bit, len(suffix_array))
            low = np.where(
                suffixes[suffix_array[probe - 1]].view(keys.dtype).ravel() < keys,
                probe,
                low,
            )
        return low

    range_starts = lower_bound(patterns)
    first_suffixes = suffixes[suffix_array.take(range_starts, mode="clip")]
    matched = np.flatnonzero(
        ((first_suffixes == patterns) | (patterns == 0)).all(axis=1)
    )
    successors = patterns[matched]
    successors[np.arange(len(matched)), np.count_nonzero(successors, axis=1) - 1] += 1
    counts = lower_bound(successors) - range_starts[matched]
    return suffix_array[concat_ranges(range_starts[matched], counts)], np.repeat(
        matched, counts
    )


register_pickle_by_value(__name__)
