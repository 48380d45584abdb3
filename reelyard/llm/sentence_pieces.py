"""SentencePiece encoding by suffix-array matching, and decoding.

Each task concatenates the distinct words in a batch of texts and builds a suffix array over them. A binary search
finds the occurrences of each piece. These become the edges of a lattice, which are sorted by position and relaxed.

In a BPE model the scores are merge ranks, so the highest-scoring path is not the encoding that a language model was
trained on. The correct encoding is the unique path on which every pair of adjacent pieces is compatible, meaning
that encoding the pair on its own yields the same two pieces (Berglund and van der Merwe, 2023). An edge is therefore
selected for its end position if it is compatible with the edge selected for its start position. The resulting ids
match the SentencePiece library exactly.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelyard.functions.columns import as_column
from reelyard.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary, read_vocabulary
from reelyard.llm.suffix_array import find_occurrences
from reelyard.llm.text_batches import (
    BATCH_BYTES,
    CHUNK_BYTES,
    to_binary_array,
    to_list_array,
    concat_lists,
    lengths_to_offsets,
    apply_text_udf,
    iter_chunk_slices,
    run_start_mask,
    to_utf8_buffer,
    iter_text_chunks,
    add_struct_fields,
)
from reelyard.operators.batches import register_pickle_by_value

_RESULT_SCHEMA = "piece_ids array<int>, round_trip boolean"
_INDEX_BYTES = 2**18
_SMALL_EDGE_COUNT = 32

# Detects unsupported models: those that normalize text, score whole paths or allow pieces to span words.
_VALIDATION_TEXT = " Ünïcode  ﬁts in the\tunsegmentable lattice:\n１２3 日本語 🙂 "


def load_piece_model(path: str) -> PieceVocabulary:
    """Load a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for other models."""
    model = SentencePieceProcessor(model_file=path)
    vocabulary = read_vocabulary(model)
    if encode_texts(vocabulary, pa.array([_VALIDATION_TEXT])).to_pylist() != [
        model.encode(_VALIDATION_TEXT)
    ]:
        raise ValueError(f"{path} is not a byte-pair model that leaves text as it is")
    return vocabulary


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``piece_ids`` and a ``round_trip`` flag that indicates whether decoding them reproduces the text.

    The round trip fails only if the text contains the space marker U+2581, which is treated as a space. Null or
    empty text produces no ids.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(vocabulary, texts)
        round_trip = pc.equal(decode_ids(vocabulary, ids), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["piece_ids", "round_trip"]
        )

    return add_struct_fields(docs, apply_text_udf(encode, _RESULT_SCHEMA, BATCH_BYTES))


def decode_pieces(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids_col: str = "piece_ids",
    out: str = "text",
) -> DataFrame:
    """Decode a column of id lists into the text column ``out``. Null lists decode to null.

    Control ids, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 byte sequences are replaced with
    U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = iter_chunk_slices(
                pc.list_value_length(batch).to_numpy(), CHUNK_BYTES
            )
            yield from (decode_ids(vocabulary, batch[chunk]) for chunk in chunks)

    id_lists = as_column(ids_col)
    return df.withColumn(
        out,
        F.when(
            id_lists.isNotNull(),
            F.arrow_udf(decode, "string")(F.coalesce(id_lists, F.array())),
        ),
    )


def encode_texts(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as a list of ids. Words include their leading spaces, and each text gets a prefix space."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, offsets = to_utf8_buffer(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & run_start_mask(is_space), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    word_chunks = iter_text_chunks(words.dictionary.view(pa.string()), _INDEX_BYTES)
    ids = pa.chunked_array(
        map(partial(_encode_words, vocabulary), word_chunks), pa.list_(pa.int32())
    ).combine_chunks()
    return concat_lists(ids.take(words.indices), np.searchsorted(boundaries, offsets))


def decode_ids(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to text and strip the prefix space."""
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.surfaces))
    )
    data, offsets = to_utf8_buffer(
        vocabulary.surfaces.take(pc.if_else(in_vocabulary, ids, None))
    )
    texts = to_binary_array(
        data, offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
    )
    return pa.array(
        [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ],
        pa.string(),
    )


def _encode_words(vocabulary: PieceVocabulary, words: pa.Array) -> pa.Array:
    symbols = _words_to_symbols(vocabulary, words)
    starts, pattern_indices = find_occurrences(symbols, vocabulary.spellings)
    selected_ids, is_boundary = _relax_edges(
        vocabulary, starts, vocabulary.spelled[pattern_indices], len(symbols)
    )
    on_path = np.zeros(len(symbols), bool)
    ends = np.flatnonzero(is_boundary & (selected_ids > 0))
    while len(ends):
        on_path[ends] = True
        ends = ends - vocabulary.lengths[selected_ids[ends]]
        ends = ends[~is_boundary[ends]]
    return to_list_array(
        selected_ids[on_path].astype(np.int32),
        np.append(0, np.cumsum(on_path)[symbols == 0]),
    )


def _words_to_symbols(vocabulary: PieceVocabulary, words: pa.Array) -> np.ndarray:
    """Return the concatenated symbols of all words, with a 0 terminator after each word."""
    data, offsets = to_utf8_buffer(words)
    is_lead_byte = (data & 0xC0) != 0x80
    char_symbols = vocabulary.symbol_of_character[
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    ]
    symbols = char_symbols[np.cumsum(is_lead_byte) - 1]
    keep_mask = is_lead_byte | (symbols == 0)
    symbols = np.where(symbols == 0, vocabulary.symbol_of_byte[data], symbols)
    return np.insert(symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets[1:]], 0)


def _relax_edges(
    vocabulary: PieceVocabulary, starts: np.ndarray, ids: np.ndarray, num_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the selected edge ending at each position, and a mask of boundaries that no edge crosses.

    Segments between boundaries are independent. Edges are sorted by their offset within the segment, so each
    vectorized step advances all segments at once.
    """
    positions = np.arange(num_positions)
    max_end = positions.copy()
    np.maximum.at(max_end, starts + 1, starts + vocabulary.lengths[ids])
    is_boundary = np.maximum.accumulate(max_end) == positions
    depth = positions - np.maximum.accumulate(positions * is_boundary)
    edge_depth = depth.astype(np.min_scalar_type(depth.max()))[starts]
    order = np.argsort(edge_depth, kind="stable")
    starts, ids = starts[order], ids[order]

    @lru_cache(maxsize=2**16)
    def check_compatibility_cached(pair_bytes: bytes) -> np.ndarray:
        """Check pair compatibility. Cached because long segments, such as a line of dashes, repeat the same pairs."""
        return vocabulary.stay_apart(np.frombuffer(pair_bytes, np.int64))

    selected_ids = np.zeros(num_positions, np.int64)
    for start, end in pairwise(lengths_to_offsets(np.bincount(edge_depth)).tolist()):
        candidate_starts = starts[start:end]
        candidate_ids = ids[start:end]
        pairs = vocabulary.pair(selected_ids[candidate_starts], candidate_ids)
        if len(pairs) < _SMALL_EDGE_COUNT:
            is_compatible = check_compatibility_cached(pairs.tobytes())
        else:
            encoded_pairs = pa.array(pairs).dictionary_encode()
            is_compatible = vocabulary.stay_apart(encoded_pairs.dictionary.to_numpy())[
                encoded_pairs.indices.to_numpy()
            ]
        compatible_ids = candidate_ids[is_compatible]
        selected_ids[
            candidate_starts[is_compatible] + vocabulary.lengths[compatible_ids]
        ] = compatible_ids
    return selected_ids, is_boundary


register_pickle_by_value(__name__)
