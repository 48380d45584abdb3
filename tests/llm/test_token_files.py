import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelyard.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from reelyard.llm.rans import PRECISION_BITS, RansCoder, quantize_frequencies
from reelyard.llm.token_files import read_token_files, write_token_files
from reelyard.llm.word_tokenizer import WordTokenizer
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text


def make_coder(ids):
    unique_ids, counts = np.unique(ids, return_counts=True)
    return RansCoder(unique_ids, quantize_frequencies(counts))


@pytest.mark.parametrize("count", [1, 511, 512, 513, 100_000])
def test_blocks_round_trip_and_compress_to_near_entropy(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 100_000
    block = (coder := make_coder(ids)).encode(ids)
    counts = np.unique(ids, return_counts=True)[1]
    assert coder.decode(block, count).tolist() == ids.tolist()
    assert 8 * len(block.words) <= 1.02 * -(counts * np.log2(counts / count)).sum()


def test_quantization_keeps_rare_id_frequencies_nonzero():
    assert quantize_frequencies(np.array([1, 10**15, 1])).min() >= 1
    assert quantize_frequencies(np.array([1, 10**15, 1])).sum() == 2**PRECISION_BITS


@pytest.mark.parametrize("field", ["checkpoint", "words", "checksum"])
def test_decode_detects_corruption(field):
    ids = np.random.default_rng(0).integers(0, 50, 5000)
    block = (coder := make_coder(ids)).encode(ids)
    value = getattr(block, field)
    corrupted = value ^ 1 if field == "checksum" else bytes([value[0] ^ 1]) + value[1:]
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block._replace(**{field: corrupted}), len(ids))


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_caching_does_not_change_token_ids(name):
    rng = random.Random(0)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    parts = [
        *"aAbJéİΣß1.,!'<| \t\n\x0b\x1c\x85\xa0́̌🙂語",
        "  ",
        "'s",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    parts += [
        "É",
        " Word, ",
        "\u0344",
        "\u0323",
        "\u0958",
        "\u1112\u1161",
        "\u2000",
        "\u212b",
    ]
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer = WordTokenizer(tokenizer_json)
    assert tokenizer._by_word == (name == WORD_TOKENIZER_FILE)
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1000)]
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_token_files_contain_all_rows_in_doc_id_order(spark, as_if_large, tmp_path):
    rows = [*((n * 37 % 200, generate_text(n, n)) for n in range(200)), *EDGE_CASE_ROWS]
    write_token_files(
        make_corpus_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
        block_tokens=2000,
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        )
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert len(list(tmp_path.glob("blocks/segment=*"))) > 1


def test_empty_corpus_produces_readable_files(spark, tmp_path):
    write_token_files(
        make_corpus_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
