"""Hash functions for NumPy arrays. Arithmetic wraps around at 64 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        mixed *= np.uint64(multiplier)
        mixed ^= mixed >> shift
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and sorted values of unsigned 64-bit hashes.

    Sorting values is several times faster than argsort, so each hash's low bits are replaced with its index.
    Hashes rarely differ only in those bits; when they do, a second sort corrects the order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~index_mask
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = np.bitwise_and(tagged, index_mask, out=tagged).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        return order[permutation], sorted_hashes[permutation]
    return order, sorted_hashes


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each duplicate hash, return the index of its previous occurrence and its own index."""
    order, sorted_hashes = sort_hashes(hashes)
    matches = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    return order[matches], order[matches + 1]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values as ``(codes, uniques)``. Fast for low-cardinality input."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), encoded.dictionary.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to each power from 1 to ``count``."""
    return np.cumprod(np.full(count, base, np.uint64))
