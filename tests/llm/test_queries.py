"""Tests for the predefined corpus queries and the pipeline, run on the small tables."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelyard.duckdb_sql import load_sql
from reelyard.llm import queries
from reelyard.sources.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def documents(small_data):
    return pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def items(small_data):
    return pq.read_table(f"{small_data}/benchmark.parquet").to_pylist()


def zip_with_documents(result, documents):
    return zip(sorted(result.collect()), documents.to_pylist(), strict=True)


def test_exact_duplicate_groups_match_reference_sql(spark, small_data, documents):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents)
            .sql(load_sql("exact_duplicate_groups"))
            .fetchall()
        )
    assert_same_rows(queries.exact_duplicate_groups(spark, small_data), expected)


def test_contamination_matches_substring_search(spark, small_data, documents, items):
    for row, doc in zip_with_documents(
        queries.benchmark_contamination(spark, small_data), documents
    ):
        assert row.item_ids == [
            item["item_id"]
            for item in items
            if item["text"].upper() in doc["text"].upper()
        ]


def test_identifies_language_of_held_out_documents(spark, small_data, documents):
    pairs = list(
        zip_with_documents(queries.document_languages(spark, small_data), documents)
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_token_index_matches_reference_tokenizer(spark, small_data, documents):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    offset = 0
    for row, doc in zip_with_documents(
        queries.token_file_index(spark, small_data), documents
    ):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        assert row[1:] == (
            offset,
            len(ids),
            zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)),
        )
        offset += len(ids)


def test_shard_manifest_has_expected_sizes_checksums_and_shards(
    spark, small_data, documents
):
    for row, doc in zip_with_documents(
        queries.shard_manifest(spark, small_data), documents
    ):
        text_bytes = doc["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)


def test_each_pipeline_stage_drops_expected_documents(spark, small_data, items):
    text = generate_text(20, 300)
    footer = generate_text(21, 60)
    rows = [
        (1, f"{text}\n{footer}"),
        (2, "404 ***"),
        (3, footer),
        (4, f"{text} more\n{footer}"),
    ]
    rows += [
        (5, f"{generate_text(22, 300)} {items[0]['text']} {generate_text(23, 50)}"),
        (6, f"{generate_text(24, 80)}\n{footer}"),
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, "xx", None, None) for row in rows + EDGE_CASE_ROWS],
    )
    docs = docs.withColumns(
        {
            name: F.lit("mine")
            for name in ("key", "score", "kept", "removed_lines", "original")
        }
    )
    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, small_data), name)
        assert result.dtypes == docs.dtypes
        docs = result
        remaining_ids.append(
            {
                doc_id
                for (doc_id,) in collect_rows(
                    docs.select("doc_id").filter("doc_id BETWEEN 1 AND 6")
                )
            }
        )
    assert remaining_ids == [{1, 3, 4, 5, 6}, {1, 4, 5, 6}, {1, 5, 6}, {1, 6}]
    assert collect_rows(docs.filter("doc_id = 6").select("text", "n_chars")) == [
        (generate_text(24, 80), len(generate_text(24, 80)))
    ]
    encoded = corpus_pipeline.tokenize(spark, docs, small_data).collect()
    assert len(encoded) == docs.count() and all(row.round_trip for row in encoded)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id bigint, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/ids"])
    assert spark.read.parquet(f"{tmp_path}/ids").collect() == []


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, small_data
):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(1, "words"), (2, "404 ***"), (3, None), (4, "語")]
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs, small_data).select("doc_id"),
        [(1,), (4,)],
    )
