"""Sets of unsigned 64-bit hashes with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairloom.llm.batches import Batches, Columns, map_batches

_CELL_BITS = 21
_N_SEGMENTS = 256
_SEGMENT_SCHEMA = "segment int, cells binary"


class SortedHashes:
    """Index over ascending hashes. They are uniformly distributed, so the high bits give an approximate position."""

    def __init__(self, keys: np.ndarray):
        self._shift = 64 - max(len(keys).bit_length(), 1)
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << 64 - self._shift
        )
        self._starts = (np.cumsum(bucket_sizes) - bucket_sizes).astype(np.int32)
        self._keys = np.append(keys, np.uint64((1 << 64) - 1))

    def __len__(self) -> int:
        return len(self._keys) - 1

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or ``len(self)`` if it is absent."""
        indices = self._starts.take((queries >> self._shift).view(np.int64)).astype(
            np.int64
        )
        found = self._keys.take(indices)
        pending = np.flatnonzero(found < queries)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            found[pending] = keys = self._keys.take(next_indices)
            pending = pending.compress(keys < queries.take(pending))
        return np.maximum(indices, (found != queries) * len(self), out=indices)


class BloomFilter:
    """Fixed-size 16 MB Bloom filter over a table's hashes. Saturation adds false positives, never false negatives.

    ``keys_of`` extracts the hashes from a record batch. The filter is built and merged on the executors, and the driver
    collects only the merged segments.
    """

    def __init__(
        self, table: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray]
    ):
        partial_filters = map_batches(
            table, partial(_build_partial_filter, keys_of=keys_of), _SEGMENT_SCHEMA
        )
        self._cells = np.zeros(1 << _CELL_BITS, np.uint64)
        for segment, cells in zip(
            *map_batches(
                partial_filters.repartition("segment"),
                _merge_filter_segments,
                _SEGMENT_SCHEMA,
            )
            .toArrow()
            .columns
        ):
            self._cells.reshape(_N_SEGMENTS, -1)[segment.as_py()] = np.frombuffer(
                cells.as_buffer(), np.uint64
            )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        indices, masks = _get_cells_and_masks(keys)
        return self._cells.take(indices) & masks == masks


def _get_cells_and_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and a mask of the two bits it sets in that cell."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    return (keys >> 64 - _CELL_BITS).view(np.int64), (bits[:, None] | bits).take(
        (keys >> 1 & 4095).view(np.int64)
    )


def _build_partial_filter(
    batches: Batches, keys_of: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[Columns]:
    cells = np.zeros(1 << _CELL_BITS, np.uint64)
    for batch in batches:
        indices, masks = _get_cells_and_masks(keys_of(batch))
        # When several keys map to the same cell, only the last write takes effect, so retry the others.
        while len(indices):
            cells[indices] |= masks
            pending = np.flatnonzero(cells.take(indices) & masks != masks)
            indices = indices.take(pending)
            masks = masks.take(pending)
    yield _segments(cells)


def _merge_filter_segments(batches: Batches) -> Iterator[Columns]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, cells in zip(batch["segment"].to_pylist(), batch["cells"]):
            merged[segment] = merged.get(segment, 0) | np.frombuffer(
                cells.as_buffer(), np.uint64
            )
    yield list(merged), [cells.tobytes() for cells in merged.values()]


def _segments(cells: np.ndarray) -> Columns:
    segments = cells.reshape(_N_SEGMENTS, -1)
    nonempty_ids = np.flatnonzero(segments.max(axis=1))
    return nonempty_ids, [segments[segment].tobytes() for segment in nonempty_ids]
