import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelyard.llm.queries import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from reelyard.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    encode_texts,
    load_piece_model,
)
from reelyard.llm.suffix_array import find_occurrences
from tests.helpers import table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def test_suffix_array_finds_all_occurrences():
    rng = np.random.default_rng(0)
    symbols = rng.choice([0, 1, 256, 70_000], 600)
    lengths = rng.integers(1, 7, 80)
    patterns = rng.choice([1, 2, 256, 70_000], (80, 6)) * (
        np.arange(6) < lengths[:, None]
    )
    expected = [
        (start, pattern_id)
        for start in range(600)
        for pattern_id, length in enumerate(lengths)
        if symbols[start : start + length].tolist()
        == patterns[pattern_id, :length].tolist()
    ]
    assert sorted(zip(*find_occurrences(symbols, patterns))) == expected


def test_token_ids_match_sentencepiece_library(library, vocabulary):
    rng = random.Random(0)
    texts = [library.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(1500)]
    texts += [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in ("ab", "ACGT", " \n", " =-", "a ▁")
        for _ in range(20)
    ]
    texts += [character * length for character in " -a." for length in range(40)]
    assert encode_texts(vocabulary, pa.array(texts)).to_pylist() == library.encode(
        texts
    )
    assert encode_texts(vocabulary, pa.array([""])).to_pylist() == [[]]


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    encoded = encode_pieces(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, "a▁mark <s>")]), vocabulary
    )
    decoded = decode_pieces(encoded, vocabulary, out="decoded").collect()
    assert len(decoded) == len(EDGE_CASE_ROWS) + 1
    for row in decoded:
        assert row.piece_ids == library.encode(row.text or "")
        assert (row.decoded, row.round_trip) == (
            (row.text or "").replace("▁", " "),
            row.doc_id != 1,
        )


def test_decode_handles_null_special_and_invalid_ids(spark, library, vocabulary):
    word_ids = library.encode("word")
    piece_ids_df = table(
        spark,
        "piece_ids array<int>",
        [(None,), ([],), ([1, *word_ids, None, -5, 10**6, 2],), ([258],)],
    )
    assert [row.text for row in decode_pieces(piece_ids_df, vocabulary).collect()] == [
        None,
        "",
        "word",
        "�",
    ]
