"""Encode texts and decode token ids with a SentencePiece unigram or BPE model."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pairloom.llm.batches import Batches, Columns, map_batches, map_texts
from pairloom.llm.documents import select_texts
from pairloom.llm.piece_lattice import NO_PIECE, PieceLattice
from pairloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from pairloom.llm.tokens import ENCODE_BYTES, WordCache, read_vocabulary
from pairloom.shipping import broadcast_object
from pairloom.sources.tables import require_columns

# The character SentencePiece uses to represent a space in its vocabulary.
SPACE_MARK = "▁"


class PieceModel:
    """A SentencePiece ``.model`` file. Normalisation uses the library's rules; segmentation runs in NumPy."""

    def __init__(self, path: str):
        self._definition = read_vocabulary(path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self._definition)
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        piece_types = model.SentencePiece
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in model.pieces
            )
        ):
            raise ValueError(
                f"{path} must be a unigram or BPE model with leading spaces and no user-defined pieces."
            )
        self._adds_space = normalizer_spec.add_dummy_prefix
        self._trims = normalizer_spec.remove_extra_whitespaces
        self._rewrites = bool(normalizer_spec.precompiled_charsmap) or self._trims

        piece_to_id, surfaces, byte_ids = {}, [], {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                piece_to_id[entry.piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces.append(entry.piece.replace(SPACE_MARK, " ").encode())
            elif entry.type == piece_types.BYTE:
                byte_ids[int(entry.piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(entry.piece[3:-1]))
            else:
                surfaces.append(
                    trainer_spec.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
        self.unknown_id = [entry.type for entry in model.pieces].index(
            piece_types.UNKNOWN
        )
        self._byte_ids = (
            np.array([byte_ids[value] for value in range(256)])
            if trainer_spec.byte_fallback
            else None
        )
        self._surfaces = Ragged.of_bytes(pa.array(surfaces, pa.binary()))
        self._opens_word = np.isin(
            np.arange(len(surfaces)),
            [i for piece, i in piece_to_id.items() if piece[0] == " "],
        )
        scores = np.array([entry.score for entry in model.pieces])
        self._lattice = PieceLattice(
            piece_to_id, scores, by_merges=trainer_spec.model_type == trainer_spec.BPE
        )

        # Text can be split into independent words at any character boundary whose byte pair occurs in no piece.
        piece_bytes = Ragged.of_bytes(pa.array(list(piece_to_id)))
        self._may_cut = np.arange(1 << 16) & 0xC0 != 0x80
        self._may_cut[
            np.delete(_byte_pairs(piece_bytes.values), piece_bytes.offsets[1:-1] - 1)
        ] = False

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_normalizer", "_cache")
        }

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text without adding special tokens. Nulls are treated as empty strings."""
        text_bytes = Ragged.of_bytes(
            self._normalize(texts.cast(pa.string()).fill_null(""))
        )
        split_offsets = (
            np.flatnonzero(self._may_cut[_byte_pairs(text_bytes.values)]) + 1
        )
        ids = self._cache.encode(text_bytes, split_offsets, self._encode_words)
        if self._byte_ids is not None:
            return ids
        is_unknown = ids.values == self.unknown_id
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[ids.offsets] = False
        return ids.where(~(is_unknown & follows_unknown[:-1]))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of ids. Out-of-range ids become the unknown token; invalid UTF-8 bytes become U+FFFD."""
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._surfaces))
        ids = Ragged(
            np.where(in_vocabulary, ids.values, self.unknown_id).astype(np.int32),
            ids.offsets,
        )
        ids = ids.where((self._surfaces.lengths > 0)[ids.values])
        texts = self._surfaces.take(ids.values).regroup(ids.offsets)
        if self._adds_space or self._trims:
            nonempty_rows = np.flatnonzero(ids.lengths)
            keep_mask = np.ones(len(texts.values), bool)
            keep_mask[texts.offsets[nonempty_rows]] = ~self._opens_word[
                ids.values[ids.offsets[nonempty_rows]]
            ]
            texts = texts.where(keep_mask)
        try:
            return texts.to_binary().cast(pa.string())
        except pa.ArrowInvalid:
            codecs.register_error(
                "replace_each_byte", lambda error: ("�", error.start + 1)
            )
            return pa.array(
                [
                    text.decode(errors="replace_each_byte")
                    for text in texts.to_binary().to_pylist()
                ]
            )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._rewrites:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _encode_words(self, words: pa.Array) -> Ragged:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        characters = Ragged(code_points, lengths_to_offsets(list(map(len, strings))))
        ends, piece_ids = self._lattice.segment(characters)
        word_offsets = np.searchsorted(ends, characters.offsets)
        is_unknown = piece_ids == NO_PIECE
        if self._byte_ids is None:
            return Ragged(
                np.where(is_unknown, self.unknown_id, piece_ids), word_offsets
            )

        oov_bytes = Ragged.of_bytes(
            pa.array(map(chr, code_points[ends[is_unknown]].tolist()), pa.string())
        )
        n_ids = np.ones(len(piece_ids), np.int64)
        n_ids[is_unknown] = oov_bytes.lengths
        ids = Ragged(np.repeat(piece_ids, n_ids), lengths_to_offsets(n_ids))
        ids.values[concat_ranges(ids.offsets[:-1][is_unknown], oov_bytes.lengths)] = (
            self._byte_ids[oov_bytes.values]
        )
        return ids.regroup(word_offsets)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


def encode_pieces(
    documents: DataFrame, model: PieceModel, check: bool = False
) -> DataFrame:
    """Tokenise each document without truncation and return its ``doc_id``, ``ids`` and ``n_tokens``.

    If ``check`` is set, a ``round_trip`` column reports whether decoding the ids reproduces the text. It does unless
    the model normalises the text or cannot represent it. Null or empty texts have no tokens. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored. Empty input
    returns no rows.
    """
    schema = "ids array<int>, n_tokens long" + ", round_trip boolean" * check
    encode = partial(_encode, model=broadcast_object(model), check=check)
    return map_texts(select_texts(documents), encode, schema, ENCODE_BYTES)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``. Null lists decode as empty, null ids as unknown."""
    rows = require_columns(encoded, ["doc_id", "ids"]).select(
        col("doc_id").cast("long"), "ids"
    )
    return map_batches(
        rows,
        partial(_decode, model=broadcast_object(model)),
        "doc_id long, text string",
    )


def _encode(texts: pa.Array, model: Broadcast, check: bool) -> Columns:
    ids = model.value.encode(texts)
    columns = [ids.astype(np.int32).to_lists(), ids.lengths]
    return (
        [*columns, pc.equal(model.value.decode(ids), texts.fill_null(""))]
        if check
        else columns
    )


def _decode(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    for batch in batches:
        yield batch["doc_id"], model.value.decode(Ragged.of_lists(batch["ids"]))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
