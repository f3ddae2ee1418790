"""Token totals by tokenizer version, source and language, kept current from changes instead of by recounting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping_id, lit, zeroifnull

from pairloom.llm.batches import Columns, map_texts
from pairloom.llm.documents import select_texts
from pairloom.llm.ragged import Ragged
from pairloom.llm.tokens import ENCODE_BYTES, Encoder
from pairloom.shipping import broadcast_object
from pairloom.sources.folders import list_dir, is_complete, store
from pairloom.sources.results import NumberedParts

KEYS = ("tokenizer", "source", "lang")
MEASURES = ("n_documents", "n_bytes", "n_tokens")
_SCHEMA = "tokenizer string, source string, lang string, n_documents long, n_bytes long, n_tokens long"


def count_tokens(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``n_tokens`` and ``tokenizer`` version.

    A null or empty text counts as a document with zero tokens. Rows with a null ``doc_id`` are dropped, the rest are
    deduplicated by ``doc_id``, and other columns are ignored. Texts are not truncated, and empty input returns no rows.
    """
    count_batch = partial(_count, encoder=broadcast_object(encoder))
    counts = map_texts(
        select_texts(documents, "source", "lang"),
        count_batch,
        "n_bytes long, n_tokens long",
        ENCODE_BYTES,
    )
    return counts.withColumn("tokenizer", lit(encoder.version))


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of inserted documents."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. ``counts`` must match the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose text, source, language or tokenizer changed."""
    return delete_deltas(before).unionByName(insert_deltas(after))


@dataclass(frozen=True)
class TokenLedger:
    """Persistent token totals, updated by committing batches of deltas. Supports one writer at a time.

    A commit writes only its aggregated deltas, to a folder named after the batch. It takes effect once the write
    completes and is idempotent: a failed batch can be retried, and replaying a committed batch is a no-op. The totals
    are snapshotted every ``snapshot_every`` commits to bound the number of batches a reader must aggregate.
    """

    spark: SparkSession
    folder: str
    snapshot_every: int = 16

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply any union of insert, delete and update deltas. Return False if the batch was already committed."""
        escaped_id = quote(str(batch_id), safe="").replace("%", "+")
        batch_dirs = self._started()
        if any(
            name.partition("-")[2] == escaped_id and self._is_committed(name)
            for name in batch_dirs.values()
        ):
            return False
        version = max(batch_dirs, default=0) + 1
        store(
            _aggregate_deltas(deltas),
            f"{self.folder}/batches/{version:08d}-{escaped_id}",
        )
        if version - self._snapshots.last() >= self.snapshot_every:
            self._snapshots.write(version, self.totals())
        return True

    def totals(self) -> DataFrame:
        """Return document, byte and token totals per group. Null keys form groups, and all-zero groups are omitted.

        Batch order does not matter. A delete that arrives before its insert shows as a negative total in the meantime.
        """
        snapshot_version = self._snapshots.last()
        rows = self._snapshots.read([snapshot_version])
        new_batches = [
            name
            for version, name in self._started().items()
            if version > snapshot_version and self._is_committed(name)
        ]
        if new_batches:
            paths = [f"{self.folder}/batches/{name}" for name in new_batches]
            rows = rows.unionByName(self.spark.read.schema(_SCHEMA).parquet(*paths))
        return _aggregate_deltas(rows)

    def rollup(self) -> DataFrame:
        """Return totals and per-tokenizer subtotals. ``level`` distinguishes subtotals from groups with null keys."""
        levels = array(*map(lit, ("source and language", "source", "language", "all")))
        grouping_sets = [
            KEYS,
            ("tokenizer", "source"),
            ("tokenizer", "lang"),
            ("tokenizer",),
        ]
        sums = [F.sum(name).alias(name) for name in MEASURES]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(levels[grouping_id().cast("int")].alias("level"), *sums)
        )

    @property
    def _snapshots(self) -> NumberedParts:
        return NumberedParts(self.spark, f"{self.folder}/snapshots", _SCHEMA)

    def _started(self) -> dict[int, str]:
        return {
            int(name.partition("-")[0]): name
            for name in list_dir(self.spark, f"{self.folder}/batches")
        }

    def _is_committed(self, name: str) -> bool:
        return is_complete(self.spark, f"{self.folder}/batches/{name}")


def _count(texts: pa.Array, encoder: Broadcast) -> Columns:
    return Ragged.of_bytes(texts).lengths, encoder.value.encode(texts).lengths


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    amounts = (lit(1), zeroifnull("n_bytes"), zeroifnull("n_tokens"))
    measures = [
        (amount.cast("long") * sign).alias(name)
        for name, amount in zip(MEASURES, amounts)
    ]
    return counts.select(*(col(key).cast("string") for key in KEYS), *measures)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.where(" OR ".join(f"{name} != 0" for name in MEASURES))
