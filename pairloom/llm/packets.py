"""Shuffling very many small records in packets, because a row of its own would cost each more than it holds.

A packet is an array of records of one kind and one language that are bound for one shard. Spark deals the packets out,
and a task then works on one shard of one language at a time.
"""

from __future__ import annotations

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairloom.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from pairloom.llm.hashing import sort_hashes
from pairloom.llm.memory import release_memory_if_due
from pairloom.llm.ragged import Ragged, run_bounds
from pairloom.operators.layout import short_lived_shuffles
from pairloom.sources.folders import remove_temp_dir

PACKET_SCHEMA = "language long, shard int, data binary, kind string"
# A task holds back up to this many records, so that its packets are fuller.
BUFFER_RECORDS = 1 << 19
_RECYCLED_BYTES = 24 << 20
# No two packets are equal and none is looked up, so dictionaries and statistics would only cost time.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


@dataclass(frozen=True)
class Kind:
    """A name for records of one layout."""

    name: str
    dtype: np.dtype

    def of(self, **fields: np.ndarray | float) -> np.ndarray:
        """As many records as the first field has values. Fields that are not given are zero."""
        records = np.zeros(len(next(iter(fields.values()))), self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def dealt(
        self, language: int, records: np.ndarray, shards: np.ndarray | int
    ) -> Columns:
        """Packets that take each record to its shard, or all to one. Records keep their order within a packet."""
        shards = np.broadcast_to(shards, len(records))
        order = np.argsort(shards, kind="stable")
        bounds = run_bounds(shards[order])
        data = Ragged(records.take(order), bounds).to_binary()
        return (
            np.full(len(data), language),
            shards[order[bounds[:-1]]],
            data,
            pa.repeat(self._label, len(data)),
        )

    def unpacked(self, packets: pa.RecordBatch) -> Ragged:
        """The records in each of the packets of this kind, for reading only. Adjacent packets are not copied."""
        own = np.flatnonzero(
            pc.equal(packets["kind"], self._label).to_numpy(zero_copy_only=False)
        )
        are_adjacent = len(own) and own[-1] - own[0] < len(own)
        data = (
            packets["data"].slice(own[0], len(own))
            if are_adjacent
            else packets["data"].take(own)
        )
        return Ragged.of_bytes(data, self.dtype)

    @property
    def _label(self) -> pa.Scalar:
        return pa.scalar(self.name, pa.string())


def make_record_dtype(**fields: str) -> np.dtype:
    return np.dtype(list(fields.items()))


@dataclass(frozen=True)
class Shard:
    """All packets for one shard of one language, with any further columns that they have."""

    language: int
    number: int
    packets: pa.RecordBatch

    def records(self, kind: Kind) -> np.ndarray:
        return kind.unpacked(self.packets).values

    def keep(self, kind: Kind, records: np.ndarray | None = None) -> Columns:
        """A packet that stays in this shard: of the given records, or else of those that have come."""
        return kind.dealt(
            self.language,
            self.records(kind) if records is None else records,
            self.number,
        )


@dataclass(frozen=True)
class PacketStore:
    """Packets saved by kind in a scratch folder of the caller's, so that each kind can go once it is used up."""

    spark: SparkSession
    folder: str
    n_tasks: int

    def add(self, packets: DataFrame) -> None:
        with short_lived_shuffles(self.spark):
            packets.write.options(**_PARQUET_OPTIONS).parquet(
                self.folder, mode="append", partitionBy="kind"
            )
        release_memory_if_due(self.spark)

    def read(self, *kinds: Kind) -> DataFrame:
        stored = self.spark.read.schema(PACKET_SCHEMA).parquet(self.folder)
        return stored.where(col("kind").isin([kind.name for kind in kinds])).coalesce(
            self.n_tasks
        )

    def discard(self, *kinds: Kind) -> None:
        for kind in kinds:
            remove_temp_dir(self.spark, f"{self.folder}/kind={kind.name}")


def map_shards(
    packets: DataFrame,
    function: Callable[[Shard], Iterable[Columns]],
    n_tasks: int,
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle the packets to ``n_tasks``, and call the function once for each shard of each language."""

    def apply(batches: Batches) -> Iterator[Columns]:
        _prepare_worker()
        for rows, bounds in rebatch_by_group(batches, ["language", "shard"]):
            for start, stop in pairwise(bounds):
                own = rows[start:stop]
                yield from function(
                    Shard(own["language"][0].as_py(), own["shard"][0].as_py(), own)
                )

    apply.__name__ = getattr(function, "func", function).__name__
    dealt = packets.repartition(n_tasks, "language", "shard").sortWithinPartitions(
        "language", "shard", "kind"
    )
    return map_batches(dealt, apply, schema)


def _prepare_worker() -> None:
    """Make a Python worker fit for very many short tasks. This lasts as long as the worker does.

    Spark has it collect garbage after every task, which would visit all imported modules unless they are frozen. And
    once glibc has freed one large block, it recycles smaller ones, which spares short-lived arrays their page faults.
    """
    if not gc.get_freeze_count():
        gc.freeze()
        np.empty(_RECYCLED_BYTES, np.uint8)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shards are equal ranges of unsigned 64-bit hashes."""
    return ((keys >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def split_by_language(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each batch, one ``language`` at a time."""
    for batch in batches:
        rows = batch.take(pc.sort_indices(batch["language"]))
        languages = rows["language"].to_numpy()
        yield from (
            (int(languages[start]), rows[start:stop])
            for start, stop in pairwise(run_bounds(languages))
        )


def buffer_records(
    portions: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Join small portions of each language's records into larger ones."""
    held, n_held = defaultdict(list), 0
    for language, records in portions:
        held[language].append(records)
        n_held += len(records)
        if n_held >= BUFFER_RECORDS:
            yield from (
                (language, concat_records(held.pop(language)))
                for language in list(held)
            )
            n_held = 0
    yield from ((language, concat_records(parts)) for language, parts in held.items())


def concat_records(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate records as plain bytes; NumPy would copy them field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def sum_by_key(
    records: np.ndarray, keys: np.ndarray, fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """One record for each key, with the totals of the named fields, and those keys in rising order."""
    owners, firsts = group_hashes(keys)
    totals = records.take(firsts)
    for name in fields:
        totals[name] = np.bincount(owners, records[name])
    return totals, keys[firsts]


def group_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each hash among the distinct ones, and where each of those first occurs."""
    order, ordered = sort_hashes(keys)
    is_first = np.ones(len(keys), bool)
    ranks = np.empty_like(order)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    ranks[order] = np.cumsum(is_first) - 1
    return ranks, order.compress(is_first)
