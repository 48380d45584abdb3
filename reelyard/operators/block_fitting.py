"""Executor-side steps of alternating optimization: sort a section's rows by id, or fit a block's vectors.

Rows and vectors are exchanged as messages (the ``parcels`` arguments). Each message holds serialized arrays of a given
``kind`` and is addressed to the section or delivery partition in ``part``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa

from reelyard.operators.batches import (
    as_matrix,
    slice_batches,
    pack_arrays,
    group_indices_by_value,
    register_pickle_by_value,
    unpack_arrays,
)

MESSAGE_SCHEMA = pa.schema(
    {"kind": pa.string(), "tile": pa.int32(), "data": pa.binary(), "part": pa.int32()}
)

# Message kinds. Each section lists the ids it needs from the other side. Each of its tiles holds a range of ids, their
# rows and their routes to delivery partitions.
NEEDED = "needed"
IDS = "ids"
ROWS = "rows"
ROUTES = "routes"
VECTORS, SUMS = "vectors", "sums"

# Tiles are large to amortize the calls made for each distinct row count among their ids. Each id also counts as a few
# extra rows, which bounds the number of vectors per tile.
_ROWS_PER_TILE = 2**21
_ROWS_PER_ID = 16
_ROWS_PER_SLICE = 2**14
_SLICES_PER_BUFFER = 32


class UpdateRule(Protocol):
    """Update step that computes a vector of length ``size`` for each id.

    ``vectors`` has shape (ids, rows, components) and ``labels`` has shape (ids, rows).
    """

    size: int
    dtype: type

    def sums(self, vectors: np.ndarray, labels: np.ndarray, /) -> np.ndarray:
        """Compute each id's partial sums, which are additive across subsets of its rows."""

    def solve(self, sums: np.ndarray, counts: np.ndarray, /) -> np.ndarray:
        """Solve for each id's vector from the sums over all its rows."""

    def fit(self, vectors: np.ndarray, labels: np.ndarray, /) -> np.ndarray:
        """Combine :meth:`sums` and :meth:`solve` for ids whose rows are all present."""


def deal_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into messages by section, once for each side. Rows are sorted by id for better compression."""
    for table in _buffer_batches(batches):
        for side, other_side in ((0, 1), (1, 0)):
            column_map = {
                "id": f"id_{side}",
                "hot": f"hot_{side}",
                "other": f"id_{other_side}",
                "delivery": f"delivery_{other_side}",
            }
            columns = {
                name: table[source].to_numpy()
                for name, source in (column_map | {"label": "label"}).items()
            }
            for section, indices in group_indices_by_value(
                table[f"section_{side}"].to_numpy()
            ):
                indices = indices[np.argsort(columns["id"][indices])]
                yield _build_message(
                    ROWS,
                    section,
                    **{name: values[indices] for name, values in columns.items()},
                )


def lay_out(parcels: pa.Table) -> pa.Table:
    """Sort a section's rows by id and split them into tiles, dictionary-encoding the other side's ids."""
    section = parcels["part"][0].as_py()
    rows = unpack_arrays(*parcels["data"].to_pylist())
    needed_ids, other_indices = np.unique(rows.pop("other"), return_inverse=True)
    order = np.argsort(rows["id"])
    other_indices = other_indices.astype(np.int32)
    ids = rows.pop("id").take(order)
    starts = np.flatnonzero(_run_start_mask(ids))
    ids, counts, messages = (
        ids[starts],
        np.diff(starts, append=len(ids)),
        [_build_message(NEEDED, section, id=needed_ids)],
    )
    for tile, id_indices in group_indices_by_value(
        (starts + _ROWS_PER_ID * np.arange(len(ids))) // _ROWS_PER_TILE
    ):
        row_indices = order[starts[id_indices[0]] :][: counts[id_indices].sum()]
        is_hot = rows["hot"][order[starts[id_indices]]]
        route_keys = np.sort(
            rows["delivery"][row_indices] * np.int64(len(id_indices))
            + np.repeat(np.arange(len(id_indices)), counts[id_indices])
        )
        deliveries, routed_indices = np.divmod(
            route_keys[np.diff(route_keys, prepend=-1) > 0], len(id_indices)
        )
        messages += [
            _build_message(
                IDS,
                section,
                tile,
                id=ids[id_indices],
                count=counts[id_indices],
                hot=is_hot,
            ),
            _build_message(
                ROWS,
                section,
                tile,
                place=other_indices[row_indices],
                label=rows["label"][row_indices],
            ),
            _build_message(
                ROUTES,
                section,
                tile,
                delivery=deliveries,
                id=ids[id_indices][routed_indices],
            ),
        ]
    return pa.Table.from_batches(messages)


def wanted_ids(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the blocks' routes into one row per ``id`` and delivery partition that needs its vector."""
    for routes in (
        unpack_arrays(data)
        for kind, _, data in _iter_messages(blocks)
        if kind == ROUTES
    ):
        batch = pa.record_batch(
            {"part": routes["delivery"].astype(np.int32), "id": routes["id"]}
        )
        yield from slice_batches([batch], _ROWS_PER_SLICE)


def deal_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``part``, ``id`` and ``vector`` into messages by delivery partition."""
    for table in _buffer_batches(batches):
        ids = table["id"].to_numpy()
        vectors = as_matrix(table["vector"], None)
        for delivery, indices in group_indices_by_value(table["part"].to_numpy()):
            yield _build_message(
                VECTORS, delivery, id=ids[indices], vector=vectors[indices]
            )


def refit(
    rule: UpdateRule,
    sections: int,
    deliveries: range,
    result: int | None,
    parcels: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit one block's vectors from its delivery and route them to the ``deliveries`` that need them.

    If ``result`` is set, all vectors are also sent to that partition. Hot ids are emitted as partial sums.
    """
    block = _Block(sections, parcels, rule)
    for tile_ids, rows, routes in block.tiles():
        vectors, sums = _fit_tile(rule, tile_ids, rows, block.fixed)
        routed_indices = np.searchsorted(tile_ids["id"], routes["id"])
        indices_by_part = {
            part: routed_indices[idx]
            for part, idx in group_indices_by_value(routes["delivery"])
            if part in deliveries
        }
        if result is not None:
            indices_by_part[result] = np.arange(len(vectors))
        for part, indices in indices_by_part.items():
            if len(non_hot_indices := indices[~tile_ids["hot"][indices]]):
                counts = (
                    {"count": tile_ids["count"][non_hot_indices]}
                    if part == result
                    else {}
                )
                yield _build_message(
                    VECTORS,
                    part,
                    id=tile_ids["id"][non_hot_indices],
                    vector=vectors[non_hot_indices],
                    **counts,
                )
        if len(hot_indices := np.flatnonzero(tile_ids["hot"])):
            # Send partial sums to every delivery: one that needs a hot id for another block's rows needs these too.
            partial_sums = np.vstack([sums[i] for i in hot_indices])
            for part in {*deliveries, *indices_by_part}:
                yield _build_message(
                    SUMS,
                    part,
                    id=tile_ids["id"][hot_indices],
                    sums=partial_sums,
                    count=tile_ids["count"][hot_indices],
                )


def fit_shares(
    rule: UpdateRule, sections: int, parcels: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit one block from its delivery, yielding a partial ``id``, ``vector`` and ``count`` row per id and section."""
    block = _Block(sections, parcels, rule)
    for tile_ids, rows, _ in block.tiles():
        fitted = {
            "id": tile_ids["id"],
            "vector": _fit_tile(rule, tile_ids, rows, block.fixed)[0],
            "count": tile_ids["count"],
        }
        yield from slice_batches([_to_record_batch(rule, fitted)], _ROWS_PER_SLICE)


def as_rows(
    rule: UpdateRule, parcels: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Unpack result messages into ``id``, ``vector`` and ``count`` rows. All partial sums must be in one partition."""
    sum_payloads = []
    for kind, _, data in _iter_messages(parcels):
        if kind == SUMS:
            sum_payloads.append(data)
        else:
            yield _to_record_batch(rule, unpack_arrays(data))
    if sum_payloads:
        yield _to_record_batch(rule, _solve_partial_sums(rule, sum_payloads))


class _Block:
    """A block's serialized tiles and the ``fixed`` vectors they need. Other vectors are discarded while streaming."""

    def __init__(
        self, sections: int, parcels: Iterable[pa.RecordBatch], rule: UpdateRule
    ):
        self._tiles = defaultdict(dict)
        self._needed = None
        self._places = {}
        self.fixed = None
        needed_by_section = {}
        pending = {VECTORS: [], SUMS: []}
        for kind, (part, tile), data in _iter_messages(parcels):
            if kind == NEEDED:
                needed_by_section[part] = data
                if len(needed_by_section) == sections:
                    self._pool(needed_by_section)
            elif kind in pending:
                pending[kind].append(data)
            else:
                self._tiles[part, tile][kind] = data
            while self._places and pending[VECTORS]:
                self._keep(unpack_arrays(pending[VECTORS].pop()))
        # An empty section sends no messages, which can only be detected once the input is exhausted.
        if 0 < len(needed_by_section) < sections:
            self._pool(needed_by_section)
            for data in pending[VECTORS]:
                self._keep(unpack_arrays(data))
        if needed_by_section and pending[SUMS]:
            self._keep(_solve_partial_sums(rule, pending[SUMS]))

    def tiles(self) -> Iterator[tuple[dict[str, np.ndarray], ...]]:
        """Yield each tile's ids, rows and routes, with the rows' ``place`` remapped to an index into ``fixed``."""
        for (section, _), tile in self._tiles.items():
            tile_ids, rows, routes = (
                unpack_arrays(tile[kind]) for kind in (IDS, ROWS, ROUTES)
            )
            yield tile_ids, rows | {
                "place": self._places[section].take(rows["place"])
            }, routes

    def _pool(self, needed_by_section: dict[int, bytes]) -> None:
        """Merge and deduplicate the sections' sorted lists of needed ids, so the block stores each vector once."""
        ids = np.sort(unpack_arrays(*needed_by_section.values())["id"], kind="stable")
        self._needed = ids[_run_start_mask(ids)]
        for section, data in needed_by_section.items():
            self._places[section] = np.searchsorted(
                self._needed, unpack_arrays(data)["id"]
            ).astype(np.int32)

    def _keep(self, factors: dict[str, np.ndarray]) -> None:
        ids, vectors = factors["id"], factors["vector"]
        if self.fixed is None:
            self.fixed = np.full(
                (len(self._needed), vectors.shape[1]), np.nan, vectors.dtype
            )
        indices = np.searchsorted(self._needed, ids)
        (matches,) = (self._needed.take(indices, mode="clip") == ids).nonzero()
        self.fixed[indices[matches]] = vectors.take(matches, axis=0)


def _fit_tile(
    rule: UpdateRule,
    tile_ids: dict[str, np.ndarray],
    rows: dict[str, np.ndarray],
    fixed_vectors: np.ndarray,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a tile's fitted vectors and the sums of its hot or large ids. Ids are batched by row count."""
    counts = tile_ids["count"]
    starts = np.cumsum(tile_ids["count"]) - tile_ids["count"]
    vectors = np.zeros((len(counts), rule.size), rule.dtype)
    sums = {}

    def gather_samples(
        id_indices: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices = starts[id_indices, None] + np.arange(start, stop)
        return fixed_vectors.take(rows["place"].take(row_indices), axis=0).astype(
            np.float64, copy=False
        ), rows["label"].take(row_indices)

    for count, id_indices in group_indices_by_value(counts):
        if count <= _ROWS_PER_SLICE and not tile_ids["hot"][id_indices].any():
            chunk_size = _ROWS_PER_SLICE // count
            for chunk in (
                id_indices[offset : offset + chunk_size]
                for offset in range(0, len(id_indices), chunk_size)
            ):
                vectors[chunk] = rule.fit(*gather_samples(chunk, 0, count))
        else:
            offsets = range(0, count, _ROWS_PER_SLICE)
            total = sum(
                rule.sums(
                    *gather_samples(
                        id_indices, offset, min(offset + _ROWS_PER_SLICE, count)
                    )
                )
                for offset in offsets
            )
            vectors[id_indices] = rule.solve(total, counts[id_indices])
            sums.update(zip(id_indices, total))
    return vectors, sums


def _solve_partial_sums(
    rule: UpdateRule, parcels: list[bytes]
) -> dict[str, np.ndarray]:
    partial_sums = unpack_arrays(*parcels)
    order = np.argsort(partial_sums["id"])
    ids, starts = np.unique(partial_sums["id"][order], return_index=True)
    sums, counts = (
        np.add.reduceat(partial_sums[name][order], starts) for name in ("sums", "count")
    )
    return {
        "id": ids,
        "vector": rule.solve(sums, counts).astype(rule.dtype),
        "count": counts,
    }


def _to_record_batch(rule: UpdateRule, fitted: dict[str, np.ndarray]) -> pa.RecordBatch:
    values = fitted["vector"].ravel()
    offsets = np.arange(0, len(values) + 1, rule.size, dtype=np.int32)
    return pa.record_batch(
        fitted | {"vector": pa.ListArray.from_arrays(offsets, values)}
    )


def _run_start_mask(sorted_ids: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_ids[1:] != sorted_ids[:-1])


def _build_message(
    kind: str, part: int, tile: int = 0, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[kind], [tile], [pack_arrays(**columns)], [part]], schema=MESSAGE_SCHEMA
    )


def _iter_messages(
    parcels: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, tuple[int, int], bytes]]:
    """Yield ``(kind, (part, tile), data)`` for each message."""
    for batch in parcels:
        keys = zip(batch["part"].to_pylist(), batch["tile"].to_pylist())
        yield from zip(
            batch["kind"].to_pylist(), keys, (data.as_py() for data in batch["data"])
        )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into tables of up to ``_SLICES_PER_BUFFER`` slices."""
    slices = slice_batches(batches, _ROWS_PER_SLICE)
    while buffer := list(islice(slices, _SLICES_PER_BUFFER)):
        yield pa.Table.from_batches(buffer)


register_pickle_by_value(__name__)
