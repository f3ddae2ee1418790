"""Incrementally maintained scores over the latest translation of each pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, struct

from pairloom.functions import bleu
from pairloom.operators import scoring
from pairloom.operators.alignment import Thesaurus
from pairloom.operators.latest import OUTPUT_KEY, OUTPUT_ORDER
from pairloom.operators.scoring import STATISTICS
from pairloom.sources.folders import scratch_folder, store
from pairloom.sources.results import UpsertTable, NumberedParts

_ROW_SCHEMA = (
    "pair_id bigint, system string, finished_at timestamp, output_id bigint, n_scored int, meteor_sum decimal(18, 15), "
    + ", ".join(f"{name} int" for name in bleu.COUNTS)
)
_TOTAL_TYPES = {
    name: "decimal(38, 15)" if name == "meteor_sum" else "bigint" for name in STATISTICS
}


class IncrementalScoreAggregator:
    """Maintains the statistics of each pair's latest row and the per-system totals under ``folder``.

    Each batch updates the totals by a delta: the new contribution of its keys minus their previous contribution.
    Stored rows are never rescored, and only the buckets affected by the batch are read.
    """

    def __init__(self, spark: SparkSession, folder: str, thesaurus: Thesaurus | None):
        totals_schema = ", ".join(
            [
                "system string",
                *(f"{name} {dtype}" for name, dtype in _TOTAL_TYPES.items()),
            ]
        )
        self._spark, self._thesaurus = spark, thesaurus
        self._rows = UpsertTable(
            spark, f"{folder}/pair_statistics", _ROW_SCHEMA, OUTPUT_KEY, OUTPUT_ORDER
        )
        self._totals = NumberedParts(
            spark, f"{folder}/scores", f"{totals_schema}, bleu double, meteor double"
        )

    def add(self, outputs_df: DataFrame) -> None:
        """Score and upsert a batch of outputs. Idempotent, so it is safe to retry after a failure at any point.

        The new totals are written first, under the next version number. They become visible atomically with the
        rows when the merge commits that version.
        """
        version = self._rows.version()
        stats_df = scoring.row_statistics(outputs_df, self._thesaurus).select(
            *OUTPUT_KEY, *OUTPUT_ORDER, *STATISTICS
        )
        with scratch_folder(self._spark, "scored-delivery") as scratch_dir:
            batch_df = store(stats_df, scratch_dir)
            stored_df = self._rows.read(keys=batch_df.select(*OUTPUT_KEY).distinct())
            combined_df = (
                self._totals.read([version])
                .select("system", *STATISTICS)
                .union(_compute_deltas(stored_df, batch_df))
            )
            self._totals.write(
                version + 1,
                scoring.with_scores(scoring.sum_statistics(combined_df, ["system"])),
            )
            self._rows.merge(batch_df, is_stored=True)

    def scores(self) -> DataFrame:
        """Return the current ``n_pairs``, ``bleu`` and ``meteor`` for each system with at least one scored pair."""
        totals_df = self._totals.read([self._rows.version()]).where("n_scored > 0")
        return totals_df.selectExpr("system", "n_scored AS n_pairs", "bleu", "meteor")


def _compute_deltas(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return signed statistics that add each key's latest row and retract its stored row, if any."""
    combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        batch_df, allowMissingColumns=True
    )

    def build_stats_struct(sign: int) -> Column:
        return struct(*STATISTICS, lit(sign).alias("sign"))

    deltas = array(
        max_by(build_stats_struct(1), struct(*OUTPUT_ORDER)),
        max_by(build_stats_struct(-1), "is_stored"),
    )
    return _apply_sign(
        combined_df.groupBy(*OUTPUT_KEY)
        .agg(deltas.alias("both"))
        .select("system", inline("both"))
    )


def _apply_sign(stats_df: DataFrame) -> DataFrame:
    signed_exprs = (
        f"cast(if(sign > 0, {name}, -{name}) AS {dtype}) AS {name}"
        for name, dtype in _TOTAL_TYPES.items()
    )
    return stats_df.selectExpr("system", *signed_exprs)
