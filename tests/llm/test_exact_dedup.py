import random
from collections import defaultdict

import pytest

from reelyard.llm import exact_dedup
from reelyard.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep_id = max((n for n in ids if n is not None), default=None)
        yield doc_id, text, keep_id, len(ids), doc_id == keep_id


def test_distinguishes_texts_when_all_hashes_collide(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_SORT_BUCKETS", 1)
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 6))) for _ in range(300)] + [
        "aéaéaa"
    ] * 150
    rows = list(enumerate(texts))
    assert_same_rows(
        mark_exact_duplicates(make_corpus_df(spark, rows), block_bytes=3),
        reference_exact_dedup(rows),
    )


def test_handles_edge_case_rows_and_long_texts_differing_by_one_character(spark):
    long_text = "z" * 100_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (3, long_text + "z"),
        (4, long_text[:70_000] + "y" + long_text[70_001:]),
    ]
    assert_same_rows(
        mark_exact_duplicates(make_corpus_df(spark, rows), 2**15),
        reference_exact_dedup(rows),
    )


def test_keeps_exactly_one_row_per_text(spark):
    docs = make_corpus_df(
        spark,
        [
            (1, "a"),
            (3, "a"),
            (3, "a"),
            (None, "a"),
            (2, "A"),
            (4, None),
            (5, ""),
            (None, "b"),
        ],
    )
    assert set(deduplicated := collect_rows(drop_exact_duplicates(docs))) == {
        (3, "a"),
        (2, "A"),
        (5, ""),
        (None, "b"),
    }
    assert len(deduplicated) == 4


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        mark_exact_duplicates(make_corpus_df(spark, []), block_bytes=0)
