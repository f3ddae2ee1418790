"""Subword encoding and decoding with a vocabulary, implemented as Arrow UDFs or joins."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode_outer,
    unhex,
    when,
)

from pairloom.functions.text import concat_ordered
from pairloom.models.vocabulary import Vocabulary
from pairloom.operators.layout import repartition_if_small


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids without truncation. Returns null for null input."""
    broadcast_vocab = vocabulary.broadcast()

    @arrow_udf("array<bigint>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts)

    return encode_texts(text)


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in a text without sending the token ids back to the JVM."""
    broadcast_vocab = vocabulary.broadcast()

    @arrow_udf("int")
    def count_ids(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts).value_lengths()

    return count_ids(text)


def encode_chat(messages: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode an array of non-null (role, content) messages as token ids, followed by a generation prompt."""
    broadcast_vocab = vocabulary.broadcast()

    @arrow_udf("array<bigint>")
    def encode_chats(chats: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_vocab.value.encode_chats(chats.to_pylist()), pa.list_(pa.int64())
        )

    return encode_chats(messages)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, skipping special tokens. Returns null for null input."""
    broadcast_vocab = vocabulary.broadcast()

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        rows = id_lists.to_numpy(zero_copy_only=False)
        texts = iter(
            broadcast_vocab.value.decode([row for row in rows if row is not None])
        )
        return pa.array(
            [None if row is None else next(texts) for row in rows], pa.string()
        )

    return decode_ids(ids)


def decode_rows(
    df: DataFrame, ids_col: str, name: str, vocabulary: Vocabulary
) -> DataFrame:
    """Replace ``ids_col`` with the same text that ``decode`` returns, by joining each token id to its bytes.

    Vocabularies that are not byte-level have their own decoding rules and fall back to ``decode``.
    """
    other_cols = df.drop(ids_col).columns
    token_bytes = vocabulary.token_bytes()
    if token_bytes is None:
        return repartition_if_small(df).select(
            *other_cols, decode(ids_col, vocabulary).alias(name)
        )
    # A token can end inside a multi-byte character, so keep the bytes hex-encoded until the row is reassembled.
    hex_lookup = pa.table(
        {
            "_id": list(token_bytes),
            "_hex": [data.hex() for data in token_bytes.values()],
        }
    )
    # Repartition by row id before exploding, so that the later groupBy needs no shuffle.
    indexed_df = df.withColumn("_row", monotonically_increasing_id()).repartition(
        "_row"
    )
    tokens_df = indexed_df.select(
        "_row",
        *other_cols,
        isnull(ids_col).alias("_is_null"),
        posexplode_outer(ids_col).alias("_at", "_id"),
    )
    token_hex_df = tokens_df.join(
        broadcast(df.sparkSession.createDataFrame(hex_lookup)), "_id", "left"
    )
    row_hex_df = token_hex_df.groupBy("_row", *other_cols, "_is_null").agg(
        concat_ordered(col("_hex"), "_at").alias("_hex")
    )
    text = make_valid_utf8(unhex("_hex").cast("string"))
    return row_hex_df.select(*other_cols, when(~col("_is_null"), text).alias(name))
