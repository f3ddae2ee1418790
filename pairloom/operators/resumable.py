"""A checkpointed translation run that can be resumed after any interruption."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pairloom.operators.translation import Translator
from pairloom.sources.folders import list_dir, scratch_folder, store
from pairloom.sources.results import NumberedParts
from pairloom.sources.tables import require_columns

log = logging.getLogger(__name__)

MIN_CHECKPOINT_BATCHES = 3


@dataclass(frozen=True)
class ResumableRun:
    """Translates ``rows``, deduplicated by key, in batches and checkpoints each completed batch under ``folder``.

    An interruption loses at most the batch in progress. There are at least ``instalments`` batches, and enough that
    each fits in one wave of tasks: the translator's ``rows_per_task`` for every core.
    """

    rows: DataFrame
    translator: Translator
    folder: str
    key: str
    text: str = "text"
    keep: Sequence[str] = ()
    instalments: int = MIN_CHECKPOINT_BATCHES

    def advance(self, max_instalments: int | None = None) -> bool:
        """Translate up to ``max_instalments`` batches of pending rows and return whether the run is complete.

        Pending rows are determined only by the saved keys, so the input may grow between runs. They are staged in
        one pass, partitioned by batch, to avoid a full scan of the input for every batch.
        """
        spark = self.rows.sparkSession
        parts = self._parts()
        pending_df = (
            require_columns(self.rows, [self.key, self.text], "The table to translate")
            .select(self.key, *self.keep, self.text)
            .dropDuplicates([self.key])
            .join(self.saved(), self.key, "left_anti")
        )
        with scratch_folder(spark, "pending-translations") as scratch_dir:
            pending_df, staging_dir = (
                store(pending_df, f"{scratch_dir}/pending"),
                f"{scratch_dir}/queue",
            )
            rows_per_wave = (
                spark.sparkContext.defaultParallelism * self.translator.rows_per_task
            )
            n_batches = max(
                self.instalments, math.ceil(pending_df.count() / rows_per_wave)
            )
            batched_df = pending_df.withColumn(
                "instalment", pmod(xxhash64(self.key), n_batches)
            )
            # Rebalance so that each task does not write a small file for every batch.
            batched_df.hint("rebalance", "instalment").write.parquet(
                staging_dir, partitionBy="instalment"
            )
            pending_batches = [
                name
                for name in list_dir(spark, staging_dir)
                if name.startswith("instalment=")
            ]
            batches_to_run = pending_batches[:max_instalments]
            for part_number, name in enumerate(batches_to_run, start=parts.last() + 1):
                batch_df = spark.read.schema(pending_df.schema).parquet(
                    f"{staging_dir}/{name}"
                )
                translated_df = self.translator.translate(batch_df, self.text, self.key)
                parts.write(
                    part_number,
                    translated_df.select(self.key, *self.keep, "translated"),
                )
        log.info(
            "Saved %d of %d open instalments under %s.",
            len(batches_to_run),
            len(pending_batches),
            self.folder,
        )
        return len(batches_to_run) == len(pending_batches)

    def saved(self) -> DataFrame:
        """Return the translations checkpointed so far: the key, the columns in ``keep`` and ``translated``."""
        parts = self._parts()
        return parts.read(parts.numbers())

    def _parts(self) -> NumberedParts:
        schema = self.rows.select(
            self.key, *self.keep, lit(None).cast("string").alias("translated")
        ).schema
        return NumberedParts(self.rows.sparkSession, self.folder, schema)
