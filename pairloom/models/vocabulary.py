"""A subword vocabulary in the ``tokenizer.json`` format, with the special token ids needed for training and chat."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from tokenizers import Tokenizer, decoders, pre_tokenizers

from pairloom.functions.prompts import ChatTemplate
from pairloom.functions.text import WHITESPACE
from pairloom.shipping import broadcast_object

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_FILE_BYTES = 128 << 20
WORD_CACHE_BYTES = 128 << 20
_BYTES_PER_CACHE_ENTRY = 128

# Delimiter inserted at split points. This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"
_WHITESPACE_SPLIT_PATTERN = f"({'|'.join(WHITESPACE)})".encode() + _SPLIT_MARKER

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {
    chr(code): byte
    for code, byte in (
        *zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES),
        *enumerate(_NON_PRINTABLE_BYTES, 0x100),
    )
}


class Vocabulary:
    """Batch text encoder and decoder, broadcast once and parsed once per Python worker.

    ``pad_id`` is the vocabulary's pad token, falling back to the end-of-text token. Turn markers missing from the
    vocabulary are assigned the first unused ids: ``size`` for end-of-turn and ``size + 1`` for start-of-turn.
    """

    def __init__(
        self,
        path: str,
        end_of_text: str = "<|endoftext|>",
        pad_token: str = "<pad>",
        template: ChatTemplate = ChatTemplate(),
    ):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary.")
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_ids: dict[str, bytes] = {}
        self._cached_bytes = 0
        self._broadcasts: dict[str, Broadcast] = {}

        tokenizer = Tokenizer.from_str(self._definition)
        self.template = template
        self.size = tokenizer.get_vocab_size()
        self.eos_id = tokenizer.token_to_id(end_of_text)
        if self.eos_id is None:
            raise ValueError(
                f"{path} has no token {end_of_text}; name its end-of-text token."
            )
        configured_pad_id = (tokenizer.padding or {}).get("pad_id")
        self.pad_id = _get_first_non_null_id(
            configured_pad_id, tokenizer.token_to_id(pad_token), self.eos_id
        )
        self.end_turn_id = _get_first_non_null_id(
            tokenizer.token_to_id(template.end_turn), self.size
        )
        self.start_turn_id = _get_first_non_null_id(
            tokenizer.token_to_id(template.start_turn), self.size + 1
        )
        self._encodes_words_apart = _encodes_words_apart(tokenizer)

    def __getstate__(self) -> dict:
        state = {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }
        return {**state, "_word_ids": {}, "_cached_bytes": 0, "_broadcasts": {}}

    @property
    def stop_ids(self) -> tuple[int, int]:
        """The token ids that stop generation."""
        return self.eos_id, self.end_turn_id

    @property
    def fingerprint(self) -> str:
        """A hash of the tokenizer definition, chat template and special ids that determine the encoding."""
        return hashlib.sha256(
            repr([self._definition, self.template, self.eos_id, self.pad_id]).encode()
        ).hexdigest()

    def broadcast(self) -> Broadcast:
        """Return this vocabulary as a broadcast variable, cached for the current Spark application."""
        app_id = SparkContext.getOrCreate().applicationId
        if app_id not in self._broadcasts:
            self._broadcasts = {app_id: broadcast_object(self)}
        return self._broadcasts[app_id]

    def encode(self, texts: pa.Array | Sequence[str | None]) -> pa.ListArray:
        """Encode each text as token ids, without truncating or adding special tokens. Nulls are preserved.

        Words repeat so often that caching their ids is many times faster than encoding every text from scratch.
        """
        segments = self._pieces(pa.array(texts, pa.string()).cast(pa.binary()))
        words = segments.values.dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(segments.offsets), ids.values, mask=segments.is_null()
        )

    def encode_lists(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode texts like ``encode``, but return Python lists."""
        return [
            ids.tolist() for ids in self.encode(texts).to_numpy(zero_copy_only=False)
        ]

    def encode_chats(
        self, chats: Sequence[Sequence[Mapping[str, str]]]
    ) -> list[list[int]]:
        """Encode each list of (role, content) turns as chat model input ids, ending with a generation prompt."""
        template = self.template
        turn_texts = [
            turn["role"] + template.after_role + turn["content"]
            for chat in chats
            for turn in chat
        ]
        encoded = iter(
            self.encode_lists(
                [
                    template.opening,
                    template.answering_role + template.after_role,
                    *turn_texts,
                ]
            )
        )
        prefix_ids = next(encoded)
        generation_prompt_ids = next(encoded)
        prompts = []
        for chat in chats:
            turns = (
                [self.start_turn_id, *next(encoded), self.end_turn_id] for _ in chat
            )
            prompts.append(
                [
                    *prefix_ids,
                    *chain.from_iterable(turns),
                    self.start_turn_id,
                    *generation_prompt_ids,
                ]
            )
        return prompts

    def decode(
        self, id_lists: Sequence[Sequence[int]], skip_special: bool = True
    ) -> list[str]:
        """Decode each id list to text. Unknown ids are skipped, and truncated UTF-8 sequences become U+FFFD."""
        arrays = (np.asarray(ids, dtype=np.int64) for ids in id_lists)
        valid_ids = [ids[(ids >= 0) & (ids < self.size)].tolist() for ids in arrays]
        return self._tokenizer.decode_batch(valid_ids, skip_special_tokens=skip_special)

    def token_bytes(self) -> dict[int, bytes] | None:
        """Map each non-special token id to its bytes, or return None if decoding is not plain byte concatenation."""
        tokenizer = self._tokenizer
        if not isinstance(tokenizer.decoder, decoders.ByteLevel):
            return None
        special_tokens = {
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        }
        tokens = enumerate(map(tokenizer.id_to_token, range(self.size)))
        return {
            token_id: _token_to_bytes(token)
            for token_id, token in tokens
            if token and token not in special_tokens
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _pieces(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split texts before each space that follows a word, if the tokenizer encodes words independently."""
        if self._encodes_words_apart:
            texts = pc.replace_substring(texts, b" ", _SPLIT_MARKER + b" ")
            texts = pc.replace_substring_regex(texts, _WHITESPACE_SPLIT_PATTERN, rb"\1")
        return pc.split_pattern(texts, _SPLIT_MARKER)

    def _ids_of(self, words: Sequence[bytes]) -> pa.ListArray:
        if self._cached_bytes > WORD_CACHE_BYTES:
            self._word_ids, self._cached_bytes = {}, 0
        uncached = [word for word in words if word not in self._word_ids]
        encodings = self._tokenizer.encode_batch_fast(
            [word.decode() for word in uncached], add_special_tokens=False
        )
        for word, encoding in zip(uncached, encodings):
            self._word_ids[word] = packed = array("I", encoding.ids).tobytes()
            self._cached_bytes += len(word) + len(packed) + _BYTES_PER_CACHE_ENTRY

        id_buffers = list(map(self._word_ids.__getitem__, words))
        ids = np.frombuffer(b"".join(id_buffers), dtype=np.uint32)
        offsets = np.cumsum([0, *map(len, id_buffers)]) // ids.itemsize
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int64)
        )


@cache
def default_vocabulary() -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``$TOKENIZER_DIR``, used when a job does not specify a vocabulary."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a Vocabulary, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}."
        )
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to bytes, falling back to UTF-8 because added tokens may be stored as plain text."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _get_first_non_null_id(*ids: int | None) -> int:
    return next(token_id for token_id in ids if token_id is not None)


def _encodes_words_apart(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a word-to-whitespace boundary, so splitting there preserves the token ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        )
    )
