"""Build sparse suffix arrays with mergesort, comparing suffixes by polynomial prefix hashes.

A binary search over the hashes finds the longest common prefix (LCP) of two suffixes, and the next byte orders them.
Every hash-based ordering and match is verified against the bytes; a collision triggers a retry with another base.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import accumulate, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pairloom.llm.ragged import Ragged

PRIME = (1 << 31) - 1
_PAIRS_PER_CHUNK = 1 << 13


class HashCollisionError(Exception):
    """Raised when different byte sequences have the same hash."""


class Suffixes:
    """The suffixes of ``data`` that begin at ``starts``, truncated to ``lengths``."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._lengths = lengths
        self._width = int(lengths.max()) + 1
        self._bytes = sliding_window_view(np.pad(data, (0, self._width)), self._width)[
            starts
        ]
        powers = np.fromiter(
            accumulate(repeat(base, self._width - 1), lambda acc, x: acc * x % PRIME),
            np.int64,
        )
        # Skip the modulo on the sums: they fit in 64 bits and can collide only where the reduced sums would.
        hashes = np.zeros(self._bytes.shape, np.int64)
        np.multiply(self._bytes[:, :-1], powers, out=hashes[:, 1:])
        self._hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def sorted_in(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array of each bucket. The first entry in a bucket has an LCP of -1."""
        order = self._mergesort(bounds)
        non_first = np.setdiff1d(np.arange(len(order)), bounds, assume_unique=True)
        previous = order[non_first - 1]
        current = order[non_first]
        lcp = np.full(len(order), -1)
        lcp[non_first] = self.checked_extension(previous, current)
        if not self._precedes(previous, current, lcp[non_first]).all():
            raise HashCollisionError
        return order, lcp

    def checked_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair. Hashes can only overestimate it, which a byte check detects."""
        lcp = self._extension(a, b)
        for start in range(0, len(a), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            mismatches = self._bytes[a[chunk]] != self._bytes[b[chunk]]
            mismatches[:, -1] = True
            if (mismatches.argmax(axis=1) < lcp[chunk]).any():
                raise HashCollisionError
        return lcp

    def _extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._lengths[a], self._lengths[b])
        lcp = np.zeros(len(a), np.int64)
        offsets_a = a * self._width
        offsets_b = b * self._width
        for bit in reversed(range(self._width.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limits)
            lcp = np.where(
                self._hashes[offsets_a + candidate]
                == self._hashes[offsets_b + candidate],
                candidate,
                lcp,
            )
        return lcp

    def _precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b``. An exhausted suffix sorts first, and ties are broken by index."""
        next_a, next_b = (
            (self._bytes[idx, lcp].astype(int) + 1) * (lcp < self._lengths[idx])
            for idx in (a, b)
        )
        return (next_a < next_b) | (next_a == next_b) & (a < b)

    def _mergesort(self, bounds: np.ndarray) -> np.ndarray:
        """Run a bottom-up mergesort on all buckets at once, ranking each entry in its sibling run by binary search."""
        sizes = np.diff(bounds)
        starts = np.repeat(bounds[:-1], sizes)
        ends = np.repeat(bounds[1:], sizes)
        order, width = np.arange(bounds[-1]), 1
        while len(active := np.flatnonzero(ends - starts > width)):
            run_ids, run_offsets = np.divmod(active - starts[active], width)
            sibling_starts = np.minimum(
                starts[active] + (run_ids ^ 1) * width, ends[active]
            )
            entries = order[active]
            low = sibling_starts.copy()
            high = np.minimum(sibling_starts + width, ends[active])
            while len(pending := np.flatnonzero(low < high)):
                mid = (low[pending] + high[pending]) // 2
                pairs = order[mid], entries[pending]
                is_less = self._precedes(*pairs, self._extension(*pairs))
                low[pending[is_less]], high[pending[~is_less]] = (
                    mid[is_less] + 1,
                    mid[~is_less],
                )
            order[
                starts[active]
                + (run_ids & ~1) * width
                + run_offsets
                + low
                - sibling_starts
            ] = entries
            width *= 2
        return order


def compute_match_extents(
    segments: Ragged,
    anchor_offsets: np.ndarray,
    bounds: np.ndarray,
    window: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the bytes before and after each anchor covered by a match of at least ``window`` bytes within its bucket.

    ``anchor_offsets`` holds each anchor's byte offset within its segment. Matches extend in both directions, so the
    suffixes at the anchors are sorted for both the original and the reversed text.
    """
    anchors = segments.offsets[:-1] + anchor_offsets
    data = segments.values
    for base in bases or _random_bases():
        with suppress(HashCollisionError):
            forward = Suffixes(data, anchors, segments.lengths - anchor_offsets, base)
            backward = Suffixes(data[::-1], len(data) - anchors, anchor_offsets, base)
            backward_ranks = np.argsort(backward.sorted_in(bounds)[0])
            a, b = _find_covering_pairs(*forward.sorted_in(bounds), backward_ranks)
            lcps = backward.checked_extension(a, b), forward.checked_extension(a, b)
            is_match, extents = sum(lcps) >= window, np.zeros(
                (2, len(segments)), np.int64
            )
            for extent, lcp in zip(extents, lcps):
                np.maximum.at(extent, a[is_match], lcp[is_match])
                np.maximum.at(extent, b[is_match], lcp[is_match])
            return extents[0], extents[1]
    raise HashCollisionError


def _random_bases() -> Iterator[int]:
    rng = random.Random(0)
    while True:
        yield rng.randrange(256, PRIME)


def _find_covering_pairs(
    order: np.ndarray, lcp: np.ndarray, backward_ranks: np.ndarray
) -> np.ndarray:
    """Return a subset of segment pairs whose matches cover the matches of all pairs.

    Suffixes with a common prefix form an interval of the suffix array. Within an interval, a segment's longest backward
    match is with a neighbour in backward order. It is therefore enough to repeatedly split intervals at their minimum
    LCP and pair the neighbours in each.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    successors = np.full(len(order), -1)
    while (has_prev := lcp >= 0).any():
        has_neighbour = has_prev | np.append(has_prev[1:], False)
        order = order[has_neighbour]
        lcp = lcp[has_neighbour]
        has_prev = has_prev[has_neighbour]
        interval_ids = np.cumsum(~has_prev) - 1
        backward_order = order[
            np.argsort(interval_ids * len(successors) + backward_ranks[order])
        ]
        a = backward_order[:-1][has_prev[1:]]
        b = backward_order[has_prev]
        pairs.append(np.stack([a, b])[:, successors[a] != b])
        successors[a] = b
        min_lcp = np.minimum.reduceat(
            np.where(has_prev, lcp, lcp.max()), np.flatnonzero(~has_prev)
        )
        lcp = np.where(lcp == min_lcp[interval_ids], -1, lcp)
    return np.concatenate(pairs, axis=1)
