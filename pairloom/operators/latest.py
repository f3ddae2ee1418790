"""Deduplicate rows by keeping the latest one per key.

These use aggregations rather than window functions: partial aggregation keeps one row per key in each task before the
shuffle, so keys with many reruns do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

# Translations are keyed by pair and system. The latest is chosen by finish time, with arrival order as the tiebreaker.
OUTPUT_KEY = ("pair_id", "system")
OUTPUT_ORDER = ("finished_at", "output_id")

# The equivalent key and ordering for raw model calls.
CALL_KEY = ("note_id", "system")
CALL_ORDER = ("finished_at", "generation_id")


def get_latest_rows(
    df: DataFrame, key: Sequence[str] = OUTPUT_KEY, order: Sequence[str] = OUTPUT_ORDER
) -> DataFrame:
    """Return the latest row for each key, as determined by the ``order`` columns."""
    non_key_cols = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*non_key_cols), struct(*order)).alias("newest")
    )
    return latest_df.select(*key, "newest.*").select(*df.columns)


def pivot_latest_by_system(
    outputs_df: DataFrame, systems: Sequence[str], value: str = "translated"
) -> DataFrame:
    """Pivot to one row per pair and one column per system, containing ``value`` from that system's latest row."""
    system_col = col("system")
    sort_key = struct(*OUTPUT_ORDER)
    pivot_cols = (
        max_by(value, when(system_col == name, sort_key)).alias(name)
        for name in systems
    )
    return (
        outputs_df.where(system_col.isin(*systems)).groupBy("pair_id").agg(*pivot_cols)
    )


def join_latest_output(
    pairs_df: DataFrame, outputs_df: DataFrame, system: str
) -> DataFrame:
    """Left join each pair with ``output_id`` and ``translated`` from the system's latest row (null if unmatched)."""
    system_df = outputs_df.where(col("system") == system).select(
        "pair_id", *OUTPUT_ORDER, "translated"
    )
    latest_df = get_latest_rows(system_df, key=["pair_id"]).drop("finished_at")
    return pairs_df.drop("output_id", "translated").join(latest_df, "pair_id", "left")
