"""Helpers for operators that process Arrow batches with NumPy on executors."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to matrix rows. ``dtype=None`` preserves the element type."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(len(vectors), -1)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def pack_arrays(**columns: np.ndarray) -> bytes:
    """Serialize equal-length arrays to one compressed binary value, avoiding per-element overhead in Spark."""
    arrays = {
        name: (
            values
            if values.ndim == 1
            else pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
        )
        for name, values in columns.items()
    }
    batch = pa.record_batch(arrays)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def unpack_arrays(*payloads: bytes) -> dict[str, np.ndarray]:
    """Deserialize one or more :func:`pack_arrays` payloads and concatenate their arrays by name."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    table = pa.concat_tables(
        pa.ipc.open_stream(payload, options=options).read_all() for payload in payloads
    )
    return {
        name: (
            as_matrix(column, None)
            if pa.types.is_fixed_size_list(column.type)
            else column.to_numpy()
        )
        for name, column in zip(table.column_names, table.columns)
    }


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with the indices where it occurs, both in ascending order."""
    order = np.argsort(values, kind="stable")
    runs = np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
    return ((int(values[indices[0]]), indices) for indices in runs if len(indices))


register_pickle_by_value(__name__)
