"""Hash and dictionary-encode the words and sliding word windows in a batch of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pairloom.llm.hashing import BASE, mix64
from pairloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

FAMILY_WORDS = 5
# Words up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
# Left shift that discards the bytes past a word's end in an eight-byte chunk, indexed by the number of valid bytes.
_SPARE_BITS = np.arange(64, -1, -8).astype(np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data - 0x09 < 5)


def hash_words(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace only and compute a 64-bit hash of each word's raw bytes."""
    data = Ragged.of_bytes(
        pc.binary_join_element_wise(
            texts.cast(pa.binary()), b" " * 8, b"", null_handling="replace"
        )
    )
    boundaries = np.flatnonzero(np.diff(is_space(data.values), prepend=True))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(
        max(len(data.values) - 7, 0), "<u8", data.values, strides=1
    )

    def read_chunks(offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets]
        return np.left_shift(chunks, _SPARE_BITS.take(n_bytes, mode="clip"), out=chunks)

    hashes = read_chunks(starts, lengths)
    hashes += lengths.view(np.uint64) * np.uint64(BASE)
    hashes = mix64(hashes)
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = mix64(
            hashes[remaining]
            + read_chunks(starts[remaining] + offset, lengths[remaining] - offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    spans = zip(starts[remaining].tolist(), lengths[remaining].tolist())
    hashes[remaining] = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(data.values[start : start + length])
            for start, length in spans
        ),
        np.uint64,
    )
    return Ragged(hashes, np.searchsorted(starts, data.offsets))


def compute_family_hashes(words: Ragged) -> np.ndarray:
    """Return an odd hash for each text from ``hash_words``, shared by its duplicates and most near-duplicates.

    This is a MinHash over shingles of ``FAMILY_WORDS`` words. Shorter texts use the hash of all their words.
    """
    values = np.append(words.values, np.zeros(FAMILY_WORDS, np.uint64))
    shingle_hashes = compute_rolling_hashes(values, FAMILY_WORDS)
    short_text_hashes = np.zeros(len(words), np.uint64)
    for offset in range(FAMILY_WORDS):
        short_text_hashes = short_text_hashes * np.uint64(BASE) + values[
            words.offsets[:-1] + offset
        ] * (offset < words.lengths)
    shingle_hashes[
        np.maximum(words.offsets[1:, None] - np.arange(1, FAMILY_WORDS), -1)
    ] = shingle_hashes[-1] = (1 << 64) - 1
    return (
        mix64(
            np.where(
                words.lengths < FAMILY_WORDS,
                short_text_hashes,
                np.minimum.reduceat(shingle_hashes, words.offsets[:-1]),
            )
        )
        | 1
    )


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``width`` values by recursively combining smaller windows."""
    if width == 1:
        return values
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = compute_rolling_hashes(values, width - suffix_width)
    hashes = prefix_hashes[:-suffix_width] * np.uint64(pow(BASE, suffix_width, 1 << 64))
    hashes += (values if width % 2 else prefix_hashes)[width - suffix_width :]
    return hashes


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split each text on ASCII whitespace only and return the word indices and the dictionary of distinct words."""
    indices, dictionary = dictionary_encode_lists(
        pc.ascii_split_whitespace(texts.fill_null(""))
    )
    return (
        indices.where(pc.binary_length(dictionary).to_numpy()[indices.values] > 0),
        dictionary,
    )


def dictionary_encode_lists(lists: pa.Array) -> tuple[Ragged, pa.Array]:
    """Encode lists of strings as indices into the returned dictionary of distinct strings."""
    encoded = lists.flatten().dictionary_encode()
    return (
        Ragged(
            encoded.indices.to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        ),
        encoded.dictionary,
    )


def get_window_starts(words: Ragged, width: int) -> Ragged:
    """Return the start positions in ``words.values`` of each text's windows of ``width`` words."""
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged(concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts))


def encode_windows(words: Ragged, starts: np.ndarray, width: int) -> np.ndarray:
    """Encode windows as integers that are equal if and only if their word sequences match."""
    radix = int(words.values.max(initial=0)) + 1
    codes = np.zeros(len(starts), np.int64)
    for offset in range(width):
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = pd.factorize(codes)[0]
        codes = codes * radix + words.values[starts + offset]
    return codes
