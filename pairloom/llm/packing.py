"""Pack documents into training sequences, splitting only those that exceed the capacity (Ding et al. 2024)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from pairloom.llm.batches import Batches, Columns, map_batches, slice_text_batches
from pairloom.llm.configurations import Configuration, plan_packing
from pairloom.llm.documents import column, select_texts
from pairloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from pairloom.llm.staging import keep
from pairloom.llm.tokens import ENCODE_BYTES, Encoder
from pairloom.operators.skew import get_shuffle_partitions, with_prefix_sum
from pairloom.shipping import broadcast_object


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split those longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one piece containing only ``end_id``. Rows are deduplicated by
    id, rows with a null id are dropped, and other columns are ignored. Empty input produces empty output.
    """
    chunk_batches = partial(
        _cut, encoder=broadcast_object(encoder), capacity=capacity, end_id=end_id
    )
    return map_batches(
        select_texts(documents),
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using as few sequences as the planner can.

    Only the length histogram (at most ``capacity`` counts) is collected to the driver for planning. Pieces of equal
    length are then ranked in hash buckets, which tolerates any skew in lengths, and each looks up its slot by rank.
    Other columns are passed through. Ties on length are broken by ``doc_id`` and ``piece``, which must form a unique
    key. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    passthrough = struct(
        *(
            column(name)
            for name in pieces.columns
            if name not in ("sequence_id", "offset")
        )
    )
    staged_df = keep(
        pieces.select("doc_id", "piece", "length", passthrough.alias("carried")),
        "pieces",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in staged_df.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    slots = broadcast_object(_Slots(plan_packing(histogram), histogram))

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        assignments = slots.value.places(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    bucket = pmod(xxhash64("doc_id", "piece"), lit(get_shuffle_partitions(spark)))
    ranked_df = with_prefix_sum(
        staged_df, "rank", lit(1), bucket, ["doc_id", "piece"], ["length"]
    )
    return ranked_df.select(
        "carried", assign_slots("length", "rank").alias("place")
    ).select("carried.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _cut(
    batches: Batches, encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, ENCODE_BYTES):
        ids = encoder.value.encode(batch["text"]).ending_in(end_id)
        n_pieces = -(-ids.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        pieces = Ragged(
            ids.values,
            np.append(ids.offsets[doc_idx] + piece_idx * capacity, len(ids.values)),
        )
        yield batch["doc_id"].take(
            doc_idx
        ), piece_idx, piece_idx * capacity, pieces.lengths, pieces.to_binary()


class _Slots:
    """A packing plan's slots, sorted by length. A slot is one position in a configuration, across all its sequences."""

    def __init__(self, plan: Counter[Configuration], histogram: np.ndarray):
        slots, first_sequence = [], 0
        for configuration, repeats in sorted(plan.items()):
            slots += [
                (length, first_sequence, offset, repeats)
                for length, offset in zip(
                    configuration, lengths_to_offsets(configuration)
                )
            ]
            first_sequence += repeats
        _, self._sequences, self._offsets, repeats = (
            np.array(sorted(slots), np.int64).reshape(-1, 4).T
        )
        self._slot_starts = lengths_to_offsets(repeats)
        self._length_starts = lengths_to_offsets(histogram)

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its rank among pieces of the same length."""
        global_ranks = self._length_starts[lengths] + ranks
        slots = np.searchsorted(self._slot_starts, global_ranks, "right") - 1
        return (
            self._sequences[slots] + global_ranks - self._slot_starts[slots],
            self._offsets[slots],
        )
