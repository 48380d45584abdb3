"""Batch tokenization with the ``tokenizers`` library, using a per-word cache to avoid re-encoding repeated words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelyard.llm.text_batches import (
    to_list_array,
    concat_lists,
    lengths_to_offsets,
    iter_text_chunks,
)
from reelyard.operators.batches import register_pickle_by_value

MAX_CACHE_BYTES = 64 * 2**20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 4096

_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_LATIN_ONLY_PATTERN = "^[ -ÿŒœ]*$"

# Encoding this word by word gives different ids if the tokenizer preserves case or whitespace, or if its tokens span
# words and punctuation.
_PROBE_TEXT = (
    " It's  One of THE\ttwo,\n\nor 12 3 naïve İs. Été, 日本語 ... é ́ end.\r\n"
)


class WordTokenizer:
    """Caching tokenizer that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer ignores case and whitespace, texts are encoded word by word and the token ids are cached until
    the cache reaches ``MAX_CACHE_BYTES``, with no eviction. Otherwise each text is encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(
            [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()],
            _ID_LIST_TYPE,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        pieces = _split_stems_and_punctuation(words.dictionary).dictionary_encode()
        ids = concat_lists(
            self._look_up(pieces.dictionary).take(pieces.indices),
            np.arange(0, len(pieces) + 1, 2),
        )
        return concat_lists(ids.take(words.indices), word_lists.offsets.to_numpy())

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_latin = pc.match_substring_regex(
            words.take(misses), _LATIN_ONLY_PATTERN
        ).to_numpy(zero_copy_only=False)
        all_words = [self._words]
        all_ids = [self._word_ids]
        for indices, encode in (
            (misses[is_latin], self._encode_joined),
            (misses[~is_latin], self._encode_listed),
        ):
            cache_indices[indices] = sum(map(len, all_words)) + np.arange(len(indices))
            all_words.append(words.take(indices))
            all_ids += map(encode, iter_text_chunks(all_words[-1], _BYTES_PER_CALL))
        word_ids = pa.concat_arrays(all_ids)
        if self._words.nbytes + self._word_ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._word_ids = pa.concat_arrays(all_words), word_ids
        return word_ids.take(cache_indices)

    def _encode_listed(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(words))
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(counts)
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode the words as one space-separated string, which is faster than a pretokenized list.

        Tokens are mapped back to words by offset, so normalization must not shift any character.
        """
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return to_list_array(
            np.array(encoding.ids, np.uint32),
            np.searchsorted(token_starts, word_starts),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _split_stems_and_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercase stem and trailing punctuation, so "The" and "the," share a cache entry.

    Words that do not match ``_PLAIN_WORD_PATTERN`` are left unchanged and paired with an empty string.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    stems = pc.if_else(is_plain, pc.ascii_rtrim(pc.ascii_lower(words), ".,"), words)
    suffixes = pc.if_else(
        pc.less(pc.binary_length(stems), pc.binary_length(words)),
        pc.utf8_slice_codeunits(words, -1),
        "",
    )
    return pa.concat_arrays([stems, suffixes]).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )


register_pickle_by_value(__name__)
