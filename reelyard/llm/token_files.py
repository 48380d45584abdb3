"""Write a corpus as entropy-coded token ids and read it back in parallel.

A token directory contains two Parquet tables, so Spark handles commits, splits and file discovery on any file system:

- ``frequencies``: the ``frequency`` of each ``id``, computed over the whole corpus and shared by all blocks.
- ``blocks/segment=N``: segments in corpus order. Each row is a block of whole documents, with its ``start`` offset in
  the corpus, its ``doc_ids`` and their ``lengths``, and the fields of :class:`reelyard.llm.rans.EncodedBlock`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.llm.rans import EncodedBlock, RansCoder, quantize_frequencies
from reelyard.llm.text_batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    sanitize_text,
)
from reelyard.llm.word_tokenizer import WordTokenizer
from reelyard.operators.batches import slice_batches, register_pickle_by_value
from reelyard.sources.scratch import create_scratch_folder, scratch_scope

BLOCK_TOKENS = 2**19

_FREQUENCY_SCHEMA = "id int, frequency bigint"
_HEADER_SCHEMA = "start bigint, doc_ids array<bigint>, lengths array<bigint>"
_UNCOMPRESSED_BLOCK_SCHEMA = (
    f"{_HEADER_SCHEMA}, ids binary, counts array<struct<id: int, count: bigint>>"
)
_ENCODED_BLOCK_SCHEMA = (
    f"{_HEADER_SCHEMA}, segment int, checkpoint binary, words binary, checksum bigint"
)
_BATCH_BYTES = 6 * 2**20

# Rows are large, so Parquet must check the page size after every row to keep its write buffers small.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**24,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null document ids sort last, ties are broken by a hash of the text,
    and duplicate rows are kept. Blocks hold about ``block_tokens`` tokens and always end on a document boundary.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    source_partition = F.spark_partition_id().alias("origin")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), source_partition
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks_df = sorted_df.mapInArrow(
        partial(_tokenize_into_blocks, tokenizer_broadcast, end_id, block_tokens),
        _UNCOMPRESSED_BLOCK_SCHEMA,
    )
    blocks_df = blocks_df.withColumn("segment", F.spark_partition_id())

    with scratch_scope():
        staging_path = f"{create_scratch_folder(spark, 'token-ids')}/rows"
        blocks_df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(
            staging_path, compression="zstd"
        )
        blocks_df = spark.read.schema(blocks_df.schema).parquet(staging_path)

        # Both results are small enough to collect: one row per vocabulary id, and one row per shuffle partition.
        counts = (
            blocks_df.select(F.inline("counts"))
            .groupBy("id")
            .agg(F.sum("count").alias("n"))
            .toArrow()
            .sort_by("id")
        )
        segment_sizes = sorted(
            blocks_df.select("segment", F.explode("lengths"))
            .groupBy("segment")
            .sum("col")
            .collect()
        )
        starts = dict(
            zip(
                (segment for segment, _ in segment_sizes),
                accumulate((size for _, size in segment_sizes), initial=0),
            )
        )
        frequency_table = pa.table(
            {
                "id": counts["id"],
                "frequency": quantize_frequencies(counts["n"].to_numpy()),
            }
        )

        encoded_df = blocks_df.drop("counts").mapInArrow(
            partial(_encode_blocks, _build_coder(frequency_table), starts),
            _ENCODED_BLOCK_SCHEMA,
        )
        writer = encoded_df.sortWithinPartitions("segment", "start").write.options(
            **_LARGE_ROW_WRITE_OPTIONS
        )
        writer.parquet(f"{path}/blocks", partitionBy="segment", compression="none")
    spark.createDataFrame(frequency_table, _FREQUENCY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian uint32s. A corrupt block fails the
    read. So does an incomplete write, because the frequency table is written last.
    """
    coder = _build_coder(
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    blocks_df = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    return blocks_df.mapInArrow(partial(_decode_blocks, coder, packed), output_schema)


def _build_coder(frequency_table: pa.Table) -> RansCoder:
    return RansCoder(
        frequency_table["id"].to_numpy(), frequency_table["frequency"].to_numpy()
    )


def _tokenize_into_blocks(
    shared: Broadcast, end_id: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of uncompressed token ids, with ``start`` relative to the partition."""
    # Python workers keep broadcast values across tasks, so storing the tokenizer there preserves its word cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
    tokenizer, start = shared.value["tokenizer"], 0
    id_dtype = "<u2" if max(tokenizer.vocabulary_size, end_id) < 2**16 else "<u4"
    for docs in (
        b[chunk]
        for b in batches
        for chunk in iter_chunk_slices(
            pc.binary_length(b["text"]).to_numpy(), _BATCH_BYTES
        )
    ):
        id_lists = tokenizer.encode(docs["text"])
        lengths = pc.list_value_length(id_lists).to_numpy().astype(np.int64) + 1
        ids = np.insert(
            id_lists.flatten().to_numpy().astype(id_dtype),
            np.cumsum(lengths - 1),
            end_id,
        )
        offsets = lengths_to_offsets(lengths)
        for doc_slice in iter_chunk_slices(lengths, block_tokens):
            block = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            counts = np.bincount(block)
            distinct_ids = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "start": [start],
                    "doc_ids": _to_single_list_array(docs["doc_id"][doc_slice]),
                    "lengths": _to_single_list_array(lengths[doc_slice]),
                    "ids": [block.tobytes()],
                    "counts": _to_single_list_array(
                        pa.StructArray.from_arrays(
                            [distinct_ids, counts[distinct_ids]], ["id", "count"]
                        )
                    ),
                }
            )
            start += len(block)


def _encode_blocks(
    coder: RansCoder, starts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in slice_batches(batches, 1):
        data = row["ids"][0].as_buffer()
        ids = np.frombuffer(
            data, f"<u{len(data) // row['lengths'].flatten().to_numpy().sum()}"
        )
        start = starts[row["segment"][0].as_py()] + row["start"][0].as_py()
        header = {
            "start": [start],
            **{name: row[name] for name in ("doc_ids", "lengths", "segment")},
        }
        yield pa.record_batch(
            header
            | {name: [value] for name, value in coder.encode(ids)._asdict().items()}
        )


def _decode_blocks(
    coder: RansCoder, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in slice_batches(batches, 1):
        lengths = row["lengths"].flatten().to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = coder.decode(
            EncodedBlock(*(row[name][0].as_py() for name in EncodedBlock._fields)),
            offsets[-1],
        )
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].flatten(),
                "start": row["start"][0].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": (
                    to_binary_array(ids, offsets)
                    if packed
                    else to_list_array(ids.astype(np.int32), offsets)
                ),
            }
        )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


register_pickle_by_value(__name__)
