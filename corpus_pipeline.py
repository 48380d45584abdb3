"""Preprocessing pipeline that converts raw documents to token ids for training.

Each stage takes the session, the output of the previous stage, and the raw table directory. All stages except the last
preserve the ``documents`` schema. Nulls, duplicate rows and extra columns are handled as in ``reelyard.llm``, and an
empty input produces an empty output. Command-line usage::

    python corpus_pipeline.py tables/ token-ids/
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.decontamination import DEFAULT_MATCH_CONFIG, drop_contaminated
from reelyard.llm.language_id import fit_language_model, filter_by_language_score
from reelyard.llm.line_dedup import drop_repeated_lines
from reelyard.llm.near_dedup import drop_near_duplicates
from reelyard.llm.queries import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from reelyard.llm.sentence_pieces import encode_pieces, load_piece_model
from reelyard.operators.sizing import repartition_small_input
from reelyard.sources.scratch import materialize
from reelyard.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts with no letters or in an unknown language.

    Documents with a null ``lang`` are scored like any other. If all labels are null, only texts with no letters are
    dropped.
    """
    docs = repartition_small_input(docs)
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate and duplicate line sequences, drop documents left blank, and update ``n_chars`` if edited.

    A duplicate sequence is kept in the document with the lowest id. Null and empty texts are kept, and duplicate rows
    receive the same edits.
    """
    return drop_repeated_lines(docs, length_column="n_chars", lone_words=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates.

    Null ids sort last, and duplicate rows collapse to one. Null texts and texts with no words are kept unclustered.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    Partial matches also count, because line deduplication can leave only part of an item.
    """
    return drop_contaminated(
        repartition_small_input(docs),
        read_table(spark, sf_dir, "benchmark"),
        DEFAULT_MATCH_CONFIG,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ids (none for null text), token count and round-trip check."""
    encoded = encode_pieces(
        repartition_small_input(docs),
        load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
    )
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with the environment's Spark configuration and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a text corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args(argv)
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
