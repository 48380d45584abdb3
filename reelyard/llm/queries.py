"""Predefined queries over a directory with ``documents`` and ``benchmark`` tables. Each returns one row per document.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.decontamination import DEFAULT_MATCH_CONFIG, mark_contaminated
from reelyard.llm.documents import text_or_empty
from reelyard.llm.exact_dedup import mark_exact_duplicates
from reelyard.llm.language_id import fit_language_model, identify_languages
from reelyard.llm.licences import scan_licences
from reelyard.llm.line_dedup import remove_repeated_lines
from reelyard.llm.near_dedup import MinHashConfig, mark_near_duplicates
from reelyard.llm.sentence_pieces import encode_pieces, load_piece_model
from reelyard.llm.sharding import assign_shards, even_shards, get_shard_placement
from reelyard.llm.token_files import read_token_files, write_token_files
from reelyard.operators.sizing import repartition_small_input
from reelyard.sources.scratch import create_scratch_folder
from reelyard.sources.tables import read_table

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARD_COUNT = 40
RECORD_OVERHEAD_BYTES = 16


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that each document fully or partially contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    marked = mark_contaminated(
        _load_documents(spark, data_dir), benchmark, DEFAULT_MATCH_CONFIG
    )
    return marked.select("doc_id", "contaminated", "item_ids", "similarity")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with repeated boilerplate and line sequences removed, along with the removed line numbers."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), lone_words=True
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language. A quarter of the ids are ``held_out`` of training; null ids are in neither split."""
    docs = _load_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "lang_spans",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        _load_documents(spark, data_dir),
        load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)),
    )
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each text, their terms, and the matching sentences."""
    return scan_licences(_load_documents(spark, data_dir)).select(
        "doc_id", "licences", "terms", "licence_sentences"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components using a shingle similarity threshold of 85%."""
    marked = mark_near_duplicates(
        _load_documents(spark, data_dir), MinHashConfig(similarity=0.85)
    )
    return marked.select(
        "doc_id", "n_shingles", "component_id", _is_kept_document("component_id")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's start offset, token count and CRC-32."""
    path = create_scratch_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        path,
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = read_token_files(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key-based shard and slot, and its shard after increasing the shard count by one."""
    text_bytes = text_or_empty().cast("binary")
    record_size = F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = _load_documents(spark, data_dir).select(
        "doc_id", record_size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    shard_after_resize = get_shard_placement(
        F.col("doc_id"), even_shards(SHARD_COUNT + 1)
    )["shard"].alias("grown_shard")
    sharded = assign_shards(docs, even_shards(SHARD_COUNT))
    return sharded.select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
        "region",
        "rack"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", _is_kept_document("keep_id"), "text_sha256"
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _is_kept_document(canonical_id_column: str) -> Column:
    return F.col("doc_id").eqNullSafe(F.col(canonical_id_column)).alias("kept")
