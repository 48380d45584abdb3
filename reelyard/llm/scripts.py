"""Unicode script detection, word segmentation and character n-gram features for language identification."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from reelyard.llm.text_batches import to_code_points, run_start_mask
from reelyard.operators.batches import register_pickle_by_value

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFD)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_SIZES = (1, 3, 5)
NGRAM_BITS = 17

_NO_WORD, _OTHER_SCRIPT = 0, NUM_SCRIPTS - 1
_CODE_POINT_LIMIT = 0x40000
_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WordBatch:
    """Words from a batch of texts. ``ngrams`` has one hash bucket per n-gram size and character, 0 between words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    first_ngram: np.ndarray
    ngrams: np.ndarray


@dataclass(frozen=True)
class CharacterTable:
    """Lookup tables by code point: script, letter flag and lowercase form (a space for non-word characters)."""

    script: np.ndarray
    is_letter: np.ndarray
    folded: np.ndarray

    def split(self, texts: pa.Array) -> WordBatch:
        """Split texts into words, defined as runs of letters and combining marks in the same script."""
        code_points, offsets = to_code_points(texts)
        code_points = np.minimum(code_points, _CODE_POINT_LIMIT - 1).astype(np.intp)
        script = self.script[code_points]
        run_starts = np.flatnonzero(run_start_mask(script))
        word_runs = np.flatnonzero(script[run_starts] != _NO_WORD)
        start = run_starts[word_runs]
        end = run_starts[word_runs + 1]
        text_index = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, offsets))
        )
        letter_counts = np.add.reduceat(
            self.is_letter[code_points], start, dtype=np.int32
        )
        ngrams = _hash_ngrams(self.folded[code_points])
        return WordBatch(
            text_index,
            start - offsets[text_index],
            end - offsets[text_index],
            script[start],
            letter_counts,
            start,
            ngrams,
        )


@cache
def unicode_alphabet() -> CharacterTable:
    characters = [chr(code_point) for code_point in range(_CODE_POINT_LIMIT)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script = np.full(_CODE_POINT_LIMIT, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            script[first : last + 1] = script_id
    script[~np.isin(categories, ["L", "M"])] = _NO_WORD
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return CharacterTable(
        script, categories == "L", np.where(script == _NO_WORD, _SPACE, lowercase)
    )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash the n-grams ending at each character. N-grams include the spaces around a word but never cross them."""
    is_space = code_points == _SPACE
    has_ngram = ~(is_space & np.roll(is_space, 1))
    buckets = np.empty((len(NGRAM_SIZES), len(code_points)), np.intp)
    hashes = np.zeros_like(code_points)
    word_mask = (~is_space).astype(np.uint32)
    reset_values = is_space * _SPACE
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (
            np.roll(hashes, 1) + code_points + np.uint32(size << 24)
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets[NGRAM_SIZES.index(size)] = (
                hashes >> np.uint32(32 - NGRAM_BITS)
            ) * has_ngram
        hashes = hashes * word_mask + reset_values * _HASH_MULTIPLIER
    return buckets


register_pickle_by_value(__name__)
