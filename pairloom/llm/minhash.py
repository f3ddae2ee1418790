"""MinHash signatures of word shingles (Broder 1997)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pairloom.llm.hashing import BASE, hash_strings, mix64
from pairloom.llm.ragged import Ragged
from pairloom.llm.words import get_window_starts

SHINGLE_WORDS = 5
LABEL_TYPE = ">u2"


def word_hashes(word_ids: Ragged, vocabulary: pa.Array) -> Ragged:
    """Map dictionary-encoded words to hashes that are stable across batches."""
    return Ragged(hash_strings(vocabulary).take(word_ids.values), word_ids.offsets)


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` consecutive word hashes within each text."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(BASE)
        hashes += words.values[offset : offset + n_windows]
    starts = get_window_starts(words, width)
    return Ragged(mix64(hashes[starts.values]), starts.offsets)


def compute_signatures(shingles: Ragged, n_permutations: int) -> np.ndarray:
    """Compute a MinHash signature for each text with shingles: a 16-bit label of the minimum under each permutation."""
    starts = shingles.offsets[:-1][shingles.lengths > 0]
    # Multiplying by an odd number permutes the odd numbers, with no fixed point common to all permutations.
    values = shingles.values.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(values)
    min_hashes = np.empty((n_permutations, len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return (min_hashes.T >> 1).astype(LABEL_TYPE, order="C")
