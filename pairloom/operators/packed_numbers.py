"""Compact encodings for large arrays of non-negative integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def delta_encode(
    values: np.ndarray, sizes: np.ndarray, base_values: np.ndarray | int = 0
) -> np.ndarray:
    """Delta-encode non-empty ascending segments of the given sizes, each starting from its base value."""
    deltas = np.diff(values, prepend=0)
    starts = sizes_to_offsets(sizes)
    deltas[starts] = values[starts] - base_values
    return deltas


def delta_decode(
    deltas: np.ndarray, sizes: np.ndarray, base_values: np.ndarray | int = 0
) -> np.ndarray:
    values = np.cumsum(deltas, dtype=np.int64)
    starts = sizes_to_offsets(sizes)
    values += np.repeat(base_values + deltas[starts] - values[starts], sizes)
    return values


def encode_varints(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Encode integers as varints (7 bits per byte), with one binary per segment in ``sizes``, or one in total."""
    values = values.astype(np.int64)
    widths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = np.append(0, np.cumsum(widths))
    segment_offsets = offsets[
        np.append(0, np.cumsum(len(values) if sizes is None else sizes))
    ]
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(segment_offsets) - 1, buffers
    ).cast(pa.binary())


def decode_varints(encoded: bytes | pa.Buffer) -> np.ndarray:
    data = np.frombuffer(encoded, np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data.take(ends).astype(np.int64)
    pending_indices = np.flatnonzero(data.take(ends - 1) > 127)
    positions = ends[pending_indices] - 1
    while len(pending_indices):
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] - 1
    return values


def encode_byte_planes(values: np.ndarray, width: int = 4) -> bytes:
    """Split integers into byte planes, least significant first, so that small values compress much better."""
    return (
        values.astype("<u4", copy=False)
        .view(np.uint8)
        .reshape(-1, 4)
        .T[:width]
        .tobytes()
    )


def decode_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Decode integers from a matrix with one row per byte plane."""
    values = np.zeros((planes.shape[1], 4), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u4").ravel()


def concat_binaries(binaries: pa.Array) -> pa.Buffer:
    """Concatenate the values of a binary array into a single buffer."""
    _, offsets, data = (
        binaries.cast(pa.large_binary()).take(np.arange(len(binaries))).buffers()
    )
    return data[: np.frombuffer(offsets, np.int64, len(binaries) + 1)[-1]]
