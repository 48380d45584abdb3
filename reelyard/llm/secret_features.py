"""Tokenization and feature extraction for the secret tagger: token shape, context window and document type."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelyard.llm.crf import Feature
from reelyard.llm.text_batches import to_code_points, lengths_to_offsets, run_start_mask
from reelyard.operators.batches import register_pickle_by_value

# Keywords that precede a secret, known secret prefixes, and keywords that precede common false positives.
CUE_WORDS = (
    "password passwd pwd passphrase secret token key apikey api auth authorization bearer basic credential private "
    "access ghp gho glpat sk live test xoxb xoxp npm hf is was id uuid commit version build http https www com org"
).split()

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_ACCENTED = 16
_NUM_SHAPES = 32
_JOINER_CHARS = "+/_.-"
_LATIN_RANGE_END = 0x250
_LENGTH_BIN_EDGES = (2, 4, 6, 8, 11, 14, 18, 24, 32)
_NUM_LENGTH_BINS = len(_LENGTH_BIN_EDGES) + 1
_NUM_ALTERNATION_BINS = 5
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_PREFIX_BYTES = 8


def _build_character_table(char_classes: dict[str, int]) -> np.ndarray:
    table = np.zeros(_LATIN_RANGE_END + 1, np.uint8)
    for characters, bits in char_classes.items():
        table[[ord(character) for character in characters]] |= bits
    return table


_SHAPE_BITS = _build_character_table(
    {
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _UPPER,
        string.digits: _DIGIT,
        string.ascii_lowercase[6:] + string.ascii_uppercase[6:]: _NOT_HEX,
        "".join(filter(str.isalpha, map(chr, range(0xC0, _LATIN_RANGE_END)))): _LOWER
        | _NOT_HEX
        | _ACCENTED,
    }
)
_IS_JOINER = _build_character_table({_JOINER_CHARS: 1}).astype(bool)
_IS_BLANK = _build_character_table({" \t\r\xa0": 1}).astype(bool)
_LOWERCASE_TABLE = np.array(
    [
        ord(chr(code).lower()) if code < 127 else 127
        for code in range(_LATIN_RANGE_END + 1)
    ],
    np.uint8,
)
_LENGTH_BIN_TABLE = np.digitize(
    np.arange(max(_LENGTH_BIN_EDGES) + 1), _LENGTH_BIN_EDGES
)
_PREFIX_MASKS = np.array(
    [256**size - 1 for size in range(_PREFIX_BYTES + 1)], np.uint64
)
_CUE_PREFIXES = np.unique(
    np.array([word.encode() for word in CUE_WORDS], f"S{_PREFIX_BYTES}").view("<u8")
)


class TokenBatch:
    """Tokens for a batch of texts. A token is a run of Latin letters and digits, or any other non-blank character.

    ``text`` is the index of each token's source text, and ``start`` and ``end`` are code point offsets within it.
    A newline token is appended to every text.
    """

    def __init__(self, texts: pa.Array):
        code_points, offsets = to_code_points(texts)
        self._points = np.minimum(code_points, _LATIN_RANGE_END).astype(np.intp)
        self._bits = _SHAPE_BITS[self._points]
        in_word = self._bits > 0
        boundaries = np.flatnonzero(run_start_mask(in_word) | ~in_word)
        non_blank = np.flatnonzero(~_IS_BLANK[self._points[boundaries]])
        self._at = boundaries[non_blank]
        self._length = np.diff(boundaries, append=len(code_points))[non_blank]
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._at, offsets))
        )
        self.firsts = run_start_mask(self.text)
        self.start = self._at - offsets[self.text]
        self.end = self.start + self._length

    def features(self) -> Iterator[Feature]:
        """Yield each feature for all tokens in the batch. Features never cross text boundaries."""
        starts = self._at
        lengths = self._length
        first_char = self._points[self._at]
        shape = np.bitwise_or.reduceat(self._bits, starts).astype(np.intp)
        length_bin = _LENGTH_BIN_TABLE.take(lengths, mode="clip")
        cumulative_changes = lengths_to_offsets(
            run_start_mask(self._bits & (_LOWER | _UPPER | _DIGIT))
        )
        class_changes = (
            cumulative_changes[starts + lengths] - cumulative_changes[starts + 1]
        )
        is_adjacent = (
            np.append(False, starts[1:] == starts[:-1] + lengths[:-1]) & ~self.firsts
        )
        shape_feature = (shape * _NUM_LENGTH_BINS + length_bin) * 2 + is_adjacent
        for offset in (0, -1, 1):
            yield self._neighbour(
                shape_feature, 2 * _NUM_SHAPES * _NUM_LENGTH_BINS, offset
            )
        yield _bin_alternation_rate(
            class_changes, lengths
        ) * _NUM_LENGTH_BINS + length_bin, _NUM_ALTERNATION_BINS * _NUM_LENGTH_BINS

        # A span is a contiguous run of words and joiner characters, such as a key with dashes or Base64 with slashes.
        is_joinable = (shape > 0) | _IS_JOINER[first_char]
        is_span_start = ~(is_adjacent & is_joinable & np.roll(is_joinable, 1))
        span_starts = np.flatnonzero(is_span_start)
        span_lengths = np.add.reduceat(lengths, span_starts)
        tokens_per_span = np.diff(span_starts, append=len(starts))
        position_flags = (
            is_span_start + 2 * np.roll(is_span_start, -1) + 4 * (shape > 0)
        )
        span_feature = (
            np.repeat(
                _LENGTH_BIN_TABLE.take(span_lengths, mode="clip"), tokens_per_span
            )
            * 8
            + position_flags
        )
        alternation_bin = np.repeat(
            _bin_alternation_rate(
                np.add.reduceat(class_changes, span_starts), span_lengths
            ),
            tokens_per_span,
        )
        yield span_feature * _NUM_ALTERNATION_BINS + alternation_bin, _NUM_LENGTH_BINS * 8 * _NUM_ALTERNATION_BINS
        yield span_feature * _NUM_SHAPES + np.repeat(
            np.bitwise_or.reduceat(shape, span_starts), tokens_per_span
        ), _NUM_LENGTH_BINS * 8 * _NUM_SHAPES

        lexical_feature = np.where(
            shape > 0, 128 + self._cue_numbers(), _LOWERCASE_TABLE[first_char]
        )
        for offset in _CONTEXT_OFFSETS:
            yield self._neighbour(lexical_feature, 129 + len(_CUE_PREFIXES), offset)

        # Config files and source code have many assignments and short lines, which distinguishes them from prose.
        for is_marker in (
            (first_char == ord("=")) | (first_char == ord(":")),
            first_char == ord("\n"),
        ):
            density = np.bincount(self.text, is_marker) / np.bincount(self.text)
            yield np.digitize(density, (0.04, 0.1))[
                self.text
            ] * _NUM_ALTERNATION_BINS + alternation_bin, 3 * _NUM_ALTERNATION_BINS

    def _cue_numbers(self) -> np.ndarray:
        """Return each token's 1-based cue word id, or 0. Matches case-insensitively on the first eight characters."""
        lowercased = np.append(
            _LOWERCASE_TABLE[self._points], np.zeros(_PREFIX_BYTES, np.uint8)
        )
        prefixes = np.ndarray(len(self._points), "<u8", lowercased, strides=(1,))[
            self._at
        ]
        prefixes &= _PREFIX_MASKS.take(self._length, mode="clip")
        indices = np.searchsorted(_CUE_PREFIXES, prefixes)
        return (indices + 1) * (_CUE_PREFIXES.take(indices, mode="clip") == prefixes)

    def _neighbour(self, values: np.ndarray, cardinality: int, offset: int) -> Feature:
        """Return the feature of the token at a relative offset, using an extra padding category outside the text."""
        return (
            np.where(
                np.roll(self.text, -offset) == self.text,
                _shift(values, offset, cardinality),
                cardinality,
            ),
            cardinality + 1,
        )


def _shift(values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
    pad_width = abs(offset)
    return np.pad(values, pad_width, constant_values=fill_value)[
        pad_width + offset : pad_width + offset + len(values)
    ]


def _bin_alternation_rate(class_changes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bin the rate of changes between lowercase, uppercase and digits. One change, as after a capital, is ignored."""
    return np.clip(
        np.ceil((class_changes - 1) * 8 / lengths), 0, _NUM_ALTERNATION_BINS - 1
    ).astype(np.intp)


register_pickle_by_value(__name__)
