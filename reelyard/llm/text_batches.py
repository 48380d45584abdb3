"""Helpers for vectorized text processing with NumPy and Arrow inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.functions.columns import as_column
from reelyard.llm.documents import text_or_empty
from reelyard.operators.batches import register_pickle_by_value

CHUNK_BYTES = 2**20
BATCH_BYTES = 2**21

_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Batches can reach 64 MB by default, and several copies of each are held outside the executor heap.
    """
    if spark.conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONFIG_KEY, BATCH_BYTES)


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It must return one value per input text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with returning_memory():
            yield from (
                func(texts)
                for batch in batches
                for texts in iter_text_chunks(batch, chunk_bytes)
            )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that the optimizer does not evaluate it twice when its result is filtered.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text()
    )


@contextmanager
def returning_memory() -> Iterator[None]:
    """Use the system memory pool so Arrow can reuse memory freed by NumPy, and release unused memory on exit.

    Python workers outlive their tasks and would otherwise retain their peak memory alongside the executor for the
    rest of the job.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    previous_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        for pool in (previous_pool, system_pool):
            pool.release_unused()


def add_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    struct_type: StructType = docs.select(struct_col).schema[0].dataType
    other_cols = F.struct(*map(as_column, docs.drop(*struct_type.names).columns))
    return docs.select(other_cols.alias("others"), struct_col.alias("added")).select(
        "others.*", "added.*"
    )


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item of each, is below ``limit``."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` bytes without splitting any text."""
    return (
        texts[chunk]
        for chunk in iter_chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def to_code_points(
    texts: pa.Array, terminator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by ``terminator``, and their offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        terminator.join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() + len(terminator)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


register_pickle_by_value(__name__)
