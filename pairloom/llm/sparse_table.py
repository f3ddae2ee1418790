"""Vectorised constant-time range minimum queries (Bender and Farach-Colton 2000)."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """A sparse table whose row ``k`` holds the minimum of the ``2 ** k`` values starting at each index."""

    def __init__(self, values: np.ndarray):
        self._rows = np.tile(values, (max(len(values).bit_length(), 1), 1))
        for level in range(1, len(self._rows)):
            half = 1 << level - 1
            prev_row = self._rows[level - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=self._rows[level, :-half])

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._rows[level, first], self._rows[level, last - (1 << level) + 1]
        )

    def reach(
        self, starts: np.ndarray, step: int, thresholds: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count the consecutive values at or above the threshold, moving from each start in direction ``step``.

        Each query runs an independent binary search between 0 and its limit.
        """
        low, high = np.zeros_like(limits), limits.copy()
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending] + 1) // 2
            endpoints = starts[pending], starts[pending] + step * (mid - 1)
            is_valid = self.minimum(*endpoints[::step]) >= thresholds[pending]
            low[pending[is_valid]], high[pending[~is_valid]] = (
                mid[is_valid],
                mid[~is_valid] - 1,
            )
        return low
