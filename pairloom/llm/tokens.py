"""Tokenise texts, using a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from pairloom.functions.text import WHITESPACE
from pairloom.llm.batches import chunk_by_size
from pairloom.llm.hashing import hash_strings
from pairloom.llm.ragged import Ragged, lengths_to_offsets

ID_TYPE = "<u4"
MAX_VOCABULARY_BYTES = 128 << 20
# Bytes of text per batch, large enough to amortise the cache overhead.
ENCODE_BYTES = 2 << 20

_NEW_WORD_BYTES = 1 << 17
# Amortise the tokenizer's per-call overhead by joining words with a Unicode noncharacter registered as an added token.
_WORDS_PER_CALL, _JOINT = 16, "\uffff"
# Punctuation split off after an ASCII letter, so that "word" and "word." share a cache entry.
_STOP_PUNCTUATION = ".,"

# Tokenizer pipeline steps known never to look across the boundary between a word and the whitespace after it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising if it is too large to broadcast. Bare names resolve in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary.")
    return file.read_bytes()


class WordCache:
    """A size-bounded cache of token ids by word. It affects only how often words are encoded, never the results."""

    def __init__(self, max_bytes: int = 40 << 20):
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._hash_places = np.zeros(0, np.int32)

    def encode(
        self,
        texts: Ragged,
        split_offsets: np.ndarray,
        encode_words: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Split texts into words at the byte positions ``split_offsets`` and return each text's concatenated ids."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        self._make_room()
        words = Ragged(texts.values, word_offsets).to_binary().dictionary_encode()
        cache_idx = self._places(words.dictionary, encode_words)
        ids = Ragged.of_bytes(self._ids.take(cache_idx).take(words.indices), ID_TYPE)
        return ids.regroup(np.searchsorted(word_offsets, texts.offsets))

    def _places(
        self, words: pa.Array, encode_words: Callable[[pa.Array], Ragged]
    ) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any misses. ``words`` must be distinct."""
        hashes = hash_strings(words)
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._sorted_hashes, hashes[hash_order])
        cache_idx = np.full(len(words), -1)
        if len(self._words):
            cache_idx[hash_order] = self._hash_places[
                np.minimum(slots, len(self._words) - 1)
            ]
            cache_idx[
                pc.not_equal(self._words.take(cache_idx), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1

        is_miss = cache_idx < 0
        new_words = words.filter(is_miss)
        miss_ranks = np.flatnonzero(is_miss[hash_order])
        chunks = chunk_by_size(Ragged.of_bytes(new_words).lengths, _NEW_WORD_BYTES)
        ids = [
            encode_words(new_words[start:stop]).astype(ID_TYPE).to_binary()
            for start, stop in chunks
        ]
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *ids])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[miss_ranks], hashes[hash_order[miss_ranks]]
        )
        self._hash_places = np.insert(
            self._hash_places, slots[miss_ranks], cache_idx[hash_order[miss_ranks]]
        )
        return cache_idx

    def _make_room(self) -> None:
        """Evict entries until the cache fits its size limit, newest first since frequent words tend to appear early."""
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            new_size = len(self._words) * 3 // 4
            self._words, self._ids, keep_mask = (
                self._words[:new_size],
                self._ids[:new_size],
                self._hash_places < new_size,
            )
            self._sorted_hashes, self._hash_places = (
                self._sorted_hashes[keep_mask],
                self._hash_places[keep_mask],
            )


class Encoder:
    """An encoder that exactly matches a ``tokenizer.json`` tokenizer, without extra tokens, truncation or padding.

    Special token strings in the input are encoded as special tokens, or as ordinary text if ``plain`` is set.
    """

    def __init__(self, path: str, plain: bool = False):
        self._definition = read_vocabulary(path).decode()
        self._plain = plain
        self.version = f"{Path(path).stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        self._wordwise = _is_wordwise(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, Tokenizer | WordCache)
        }

    @cached_property
    def size(self) -> int:
        """The vocabulary size. The first access builds a tokenizer, which uses tens of megabytes."""
        return Tokenizer.from_str(self._definition).get_vocab_size()

    def token_id(self, token: str) -> int | None:
        return self._tokenizer.token_to_id(token)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Nulls are treated as empty strings."""
        text_bytes = Ragged.of_bytes(texts)
        split_offsets = (
            _find_word_ends(text_bytes.values) if self._wordwise else text_bytes.offsets
        )
        return self._cache.encode(text_bytes, split_offsets, self._encode_words)

    def _encode_words(self, words: pa.Array) -> Ragged:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        if not self._wordwise or _JOINT in "".join(strings):
            return _encode_each(self._tokenizer, strings)
        chunks = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        ids = _encode_each(
            self._joining_tokenizer, [_JOINT.join(chunk) + _JOINT for chunk in chunks]
        ).values
        separator_idx = np.flatnonzero(
            ids == self._joining_tokenizer.token_to_id(_JOINT)
        )
        return Ragged(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load([])

    @cached_property
    def _joining_tokenizer(self) -> Tokenizer:
        return self._load([AddedToken(_JOINT, normalized=False)])

    def _load(self, extra_tokens: list[AddedToken]) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.add_tokens(extra_tokens)
        tokenizer.encode_special_tokens = self._plain
        return tokenizer


def _encode_each(tokenizer: Tokenizer, strings: list[str]) -> Ragged:
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    return Ragged(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
        lengths_to_offsets(list(map(len, id_lists))),
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the text can safely be split into words.

    These are spaces and line feeds that definitely follow non-whitespace, and periods and commas after ASCII letters.
    """
    tail = data[2:]
    space_idx, punct_idx = (
        np.flatnonzero((tail == a) | (tail == b)) + 2
        for a, b in (b" \n", _STOP_PUNCTUATION.encode())
    )
    prev_bytes = data[space_idx - 1]
    is_space_suffix = np.zeros(1 << 16, bool)
    is_space_suffix[
        [
            int.from_bytes(space.encode()[-2:])
            for space in WHITESPACE
            if not space.isascii()
        ]
    ] = True
    space_idx = space_idx[
        (prev_bytes > ord(" "))
        & ~is_space_suffix[data[space_idx - 2].astype(np.uint16) << 8 | prev_bytes]
    ]
    return np.concatenate(
        [space_idx, punct_idx[(data[punct_idx - 1] | 0x20) - ord("a") < 26]]
    )


def _is_wordwise(config: dict) -> bool:
    """Return whether splitting a text at word boundaries is known to leave its token ids unchanged."""
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    first_step, *other_steps = _get_pipeline_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step.get("type") == "ByteLevel" and not step["add_prefix_space"]

    def can_span_words(token: dict) -> bool:
        return (
            token["lstrip"]
            or token["rstrip"]
            or any(
                char.isspace() or char in _STOP_PUNCTUATION for char in token["content"]
            )
        )

    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and (
            first_step == _WORDWISE_SPLIT
            or is_unprefixed_byte_level(first_step)
            and first_step.get("use_regex", True)
        )
        and all(map(is_unprefixed_byte_level, other_steps))
        and not any(map(can_span_words, config["added_tokens"]))
    )


def _get_pipeline_steps(step: dict | None, steps_key: str) -> list[dict]:
    return [] if step is None else step.get(steps_key, [step])
