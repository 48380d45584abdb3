"""Static rANS entropy coding (Duda, 2013), with multiple interleaved coders per block (Giesen, 2014).

The id at index ``i`` of a block is assigned to lane ``i % num_lanes``. Each lane has a state in [2^31, 2^63), and all
lanes emit 32-bit words to a single stream. The final states form the block's checkpoint, which together with the
shared frequency table allows each block to be decoded independently.
"""

import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelyard.llm.text_batches import lengths_to_offsets
from reelyard.operators.batches import register_pickle_by_value

PRECISION_BITS = 20

_STATE_LOWER_BOUND = 2**31
_WORD_BITS = 32
_IDS_PER_LANE = 512


class EncodedBlock(NamedTuple):
    """Little-endian lane states and words, and the CRC-32 of the ids as little-endian 32-bit integers."""

    checkpoint: bytes
    words: bytes
    checksum: int


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to approximately proportional, nonzero integer frequencies that sum to ``2**PRECISION_BITS``."""
    spare_slots = 2**PRECISION_BITS - len(counts)
    if spare_slots < 0:
        raise ValueError(
            f"at most {2**PRECISION_BITS} different ids can be coded, got {len(counts)}"
        )
    cumulative_counts = lengths_to_offsets(counts)
    return 1 + np.diff(
        np.floor(cumulative_counts / max(cumulative_counts[-1], 1) * spare_slots)
    ).astype(np.int64)


class RansCoder:
    """Encodes and decodes blocks of the given token ids, whose frequencies must sum to ``2**PRECISION_BITS``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self._frequency = np.zeros(ids.max(initial=0) + 1, np.uint64)
        self._frequency[ids] = frequencies
        self._first_slot = np.cumsum(self._frequency) - self._frequency

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        frequency = self._frequency[ids]
        first_slot = self._first_slot[ids]
        if not frequency.all():
            raise ValueError("an id is missing from the frequency table")
        num_lanes = len(ids) // _IDS_PER_LANE + 1
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted_words = []
        renorm_threshold = frequency << (63 - PRECISION_BITS)
        complement = 2**PRECISION_BITS - frequency
        for start in reversed(range(0, len(ids), num_lanes)):
            batch = slice(start, start + num_lanes)
            state = states[: len(ids) - start]
            (renorm_lanes,) = (state >= renorm_threshold[batch]).nonzero()
            emitted_words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= _WORD_BITS
            state += state // frequency[batch] * complement[batch] + first_slot[batch]
        return EncodedBlock(
            states.astype("<u8").tobytes(),
            b"".join(reversed(emitted_words)),
            zlib.crc32(ids.astype("<u4")),
        )

    def decode(self, block: EncodedBlock, count: int) -> np.ndarray:
        """Decode the block's ``count`` ids. Raises ``ValueError`` if the block or the frequency table is corrupt."""
        states = np.frombuffer(block.checkpoint, "<u8").astype(np.uint64)
        words = np.frombuffer(block.words, "<u4")
        ids, words_read = np.empty(count, "<u4"), 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (2**PRECISION_BITS - 1)
            decoded_ids = ids[start : start + len(state)] = self._id_of_slot[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self._frequency[decoded_ids] * (state >> PRECISION_BITS)
                + slot
                - self._first_slot[decoded_ids]
            )
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            if words_read + len(renorm_lanes) > len(words):
                raise ValueError("damaged token block: its words end early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if (
            words_read < len(words)
            or (states != _STATE_LOWER_BOUND).any()
            or zlib.crc32(ids) != block.checksum
        ):
            raise ValueError("damaged token block: it does not match its checksum")
        return ids

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        vocab_size = len(self._frequency)
        return np.repeat(
            np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size)),
            self._frequency.astype(np.int64),
        )


register_pickle_by_value(__name__)
