"""Tests for joining results back to documents without shuffling the unaffected documents."""

import pytest
from pyspark.sql import functions as F

from reelyard.llm.documents import (
    build_document_key,
    left_join_attributes,
    exclude_documents,
)
from reelyard.llm.sieve import sieve
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_corpus_df

LISTED_ROWS = [
    (None, "listed"),
    (0, "listed"),
    *((n * 2**33, "listed") for n in range(1, 1000)),
]
UNLISTED_ROWS = [(None, "other"), (0, "other"), *((n, "other") for n in range(1, 5000))]


@pytest.mark.parametrize("bits", [2**28, 100], ids=["roomy", "overfull"])
def test_joins_lose_no_rows_at_any_bloom_filter_size(
    spark, as_if_large, monkeypatch, bits
):
    monkeypatch.setattr("reelyard.llm.sieve.MAX_BITS", bits)
    docs = make_corpus_df(spark, LISTED_ROWS + UNLISTED_ROWS)
    attributes = make_corpus_df(spark, LISTED_ROWS).select(
        build_document_key(), F.lit(1).alias("fact")
    )
    assert_same_rows(
        left_join_attributes(docs, attributes),
        [(*row, 1) for row in LISTED_ROWS] + [(*row, None) for row in UNLISTED_ROWS],
    )
    assert_same_rows(exclude_documents(docs, attributes), UNLISTED_ROWS)


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates, _ = sieve(
        make_corpus_df(spark, UNLISTED_ROWS),
        make_corpus_df(spark, LISTED_ROWS),
        "doc_id",
    )
    assert candidates.count() < 0.03 * len(UNLISTED_ROWS)
