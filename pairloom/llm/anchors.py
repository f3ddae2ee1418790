"""Select the small subset of suffixes that must be sorted to find every duplicate window in a text.

Each window is anchored at its minimum-hash seed (winnowing; Schleimer, Wilkerson and Aiken 2003). The anchor depends
only on the window's bytes, so identical windows have the same seed at the same relative offset. Adjacent windows
usually share an anchor, and those that do form a segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pairloom.llm.hashing import BASE, powers
from pairloom.llm.ragged import Ragged, run_bounds

_WINDOWS_PER_CHUNK = 1 << 16


class Segments(NamedTuple):
    """Per-segment arrays: text ``row``, ``start`` and ``size``, anchor byte offset (``lead``) and seed hash (``key``).

    In periodic text the anchor advances with each period, producing a run of identical segments. Only the first is
    kept, and its ``stretch`` is the number of bytes the run covers. For all other segments ``stretch`` is 0.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    key: np.ndarray
    stretch: np.ndarray


class AnchorSegmenter:
    """Splits texts into segments so that each window of ``window`` bytes belongs to exactly one segment."""

    def __init__(self, window: int, seed: int):
        self._window, self._seed = window, seed
        max_len = _WINDOWS_PER_CHUNK + window
        self._powers = powers(BASE, max_len) * np.uint64(BASE)
        self._inverses = powers(pow(BASE, -1, 1 << 64), max_len)
        self._places = np.arange(max_len, dtype=np.uint64)
        self._place_mask = np.uint64((1 << max_len.bit_length()) - 1)

    def segments(self, texts: Ragged) -> Iterator[Segments]:
        for chunk_start in range(
            0, len(texts.values) - self._window + 1, _WINDOWS_PER_CHUNK
        ):
            data = texts.values[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self._window - 1
            ]
            yield self._segments(data, texts.offsets - chunk_start)

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        window_len, seed_len = self._window, self._seed
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        seed_hashes = (
            prefix_sums[seed_len:] - prefix_sums[:-seed_len]
        ) * self._inverses[: len(prefix_sums) - seed_len]
        minimizers = _sliding_minima(
            seed_hashes & ~self._place_mask | self._places[: len(seed_hashes)],
            window_len - seed_len + 1,
        )

        text_bounds = np.clip(
            np.concatenate([offsets, offsets - window_len + 1]), 0, len(minimizers)
        )
        bounds = np.union1d(run_bounds(minimizers), text_bounds)
        starts = bounds[:-1]
        ends = bounds[1:] + window_len - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        within_text = ends <= offsets[rows + 1]
        rows = rows[within_text]
        starts = starts[within_text]
        ends = ends[within_text]

        periodic_spans = np.zeros(len(rows), np.int64)
        keep_mask = np.ones(len(rows), bool)
        run_offsets = run_bounds(
            rows,
            ends - starts,
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts],
        )
        for run in np.flatnonzero(np.diff(run_offsets) > 1):
            first = run_offsets[run]
            last = run_offsets[run + 1] - 1
            if np.array_equal(
                data[starts[first] : ends[last - 1]],
                data[starts[first + 1] : ends[last]],
            ):
                periodic_spans[first], keep_mask[first + 1 : last + 1] = (
                    ends[last] - starts[first],
                    False,
                )

        anchors = (minimizers[starts] & self._place_mask).astype(np.int64)
        keys = seed_hashes[anchors].view(np.int64)
        columns = (
            rows,
            starts - offsets[rows],
            ends - starts,
            anchors - starts,
            keys,
            periodic_spans,
        )
        return Segments(*(column[keep_mask] for column in columns))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
