"""Translation quality checks for violations of the prompt's rules that aggregate scores do not reveal.

Input tables have the source text in ``input``, the translation in ``translated`` and the model name in ``system``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from pairloom.functions import bleu, quantities, wording
from pairloom.functions.quantities import UNITS
from pairloom.functions.text import normalize_text, sentences
from pairloom.functions.times import utc_day
from pairloom.functions.wording import COMMENTARY_MARKERS
from pairloom.operators import scoring
from pairloom.operators.latest import pivot_latest_by_system


def count_with_share(
    df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Count rows per value of ``value_col`` within each group, with each count's ``share`` of its group."""
    counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias(count_col))
    return counts_df.withColumn(
        "share", col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def with_quantity_drift(
    outputs_df: DataFrame, units: Sequence[str] = UNITS
) -> DataFrame:
    """Add source and translated quantities, ``drift`` if they differ, and ``number_drift`` if their numbers do."""
    quantities_df = outputs_df.withColumns(
        {
            "source_quantities": quantities.quantities("input", units),
            "translated_quantities": quantities.quantities("translated", units),
        }
    )
    has_drift = col("source_quantities") != col("translated_quantities")
    return quantities_df.withColumns(
        {
            "drift": has_drift,
            "number_drift": has_drift
            & quantities.has_number_mismatch("input", "translated"),
        }
    )


def count_unit_changes(
    outputs_df: DataFrame, units: Sequence[str] = UNITS
) -> DataFrame:
    """Count, per system, how often each source unit is translated as each unit, or omitted, for the same number."""
    unit_pairs_df = outputs_df.select(
        "system", inline(quantities.extract_unit_pairs("input", "translated", units))
    )
    return count_with_share(
        unit_pairs_df.where("source_unit != ''"),
        ["system", "source_unit"],
        "translated_unit",
        "n_cases",
    )


def with_commentary(
    outputs_df: DataFrame, markers: Sequence[str] = COMMENTARY_MARKERS
) -> DataFrame:
    """Add ``has_commentary`` and ``translation_only``, the output with trailing commentary removed."""
    return outputs_df.withColumns(
        {
            "has_commentary": wording.has_commentary("translated", markers),
            "translation_only": wording.without_commentary(col("translated"), markers),
        }
    )


def with_release_blockers(notes_df: DataFrame) -> DataFrame:
    """Add the ``reasons`` that block a translation's release. Also requires ``stop_reason`` and ``has_invented``."""
    blockers = {
        "cut_off": col("stop_reason").isin("length", "incomplete"),
        "no_korean": ~wording.has_korean("translated"),
        "commentary": wording.has_commentary("translated"),
        "quantity_drift": quantities.quantities("input")
        != quantities.quantities("translated"),
        "invented_term": col("has_invented"),
    }
    reasons = array_compact(
        array(*(when(condition, name) for name, condition in blockers.items()))
    )
    return notes_df.withColumn(
        "reasons", when(isnull("stop_reason"), lit(["missing"])).otherwise(reasons)
    )


def measure_commentary_impact(
    outputs_df: DataFrame, markers: Sequence[str] = COMMENTARY_MARKERS
) -> DataFrame:
    """Compute, per system, the share of outputs with commentary, and BLEU with and without that commentary.

    An output without commentary is scored once and counts towards both scores; only the others are scored twice.
    """
    versions = expr("""
        CASE WHEN has_commentary
             THEN array(struct(translated, true AS in_whole, false AS in_trimmed),
                        struct(translation_only AS translated, false AS in_whole, true AS in_trimmed))
             ELSE array(struct(translated, true AS in_whole, true AS in_trimmed))
        END""")
    versions_df = with_commentary(scoring.with_reference(outputs_df), markers).select(
        "system", "output", inline(versions)
    )
    sum_exprs = (
        expr(f"sum({name}) FILTER (WHERE in_{version}) AS {version}_{name}")
        for version in ("whole", "trimmed")
        for name in bleu.COUNTS
    )
    totals_df = (
        scoring.with_bleu_counts(scoring.with_tokens(versions_df))
        .groupBy("system")
        .agg(
            count_if("in_whole").alias("n_scored"),
            count_if(~col("in_whole")).alias("n_commented"),
            *sum_exprs,
        )
    )
    return totals_df.select(
        "system",
        "n_scored",
        (col("n_commented") / col("n_scored")).alias("commentary_share"),
        bleu.score("whole_").alias("bleu"),
        bleu.score("trimmed_").alias("bleu_trimmed"),
    )


def compute_register_shares(outputs_df: DataFrame) -> DataFrame:
    """Compute, per system, the count and share of outputs in each speech register: polite, plain or other."""
    return count_with_share(
        _with_register(outputs_df), ["system"], "register", "n_outputs"
    )


def compute_register_shifts(
    outputs_df: DataFrame, baseline: str, system: str
) -> DataFrame:
    """Cross-tabulate the registers of ``baseline`` and ``system``, using their latest outputs for each pair."""
    latest_df = pivot_latest_by_system(
        _with_register(outputs_df), [baseline, system], value="register"
    )
    paired_df = latest_df.toDF("pair_id", "base_register", "tuned_register").dropna()
    return count_with_share(paired_df, ["base_register"], "tuned_register", "n_pairs")


def with_sentence_form(outputs_df: DataFrame) -> DataFrame:
    """Add ``has_korean``, ``n_sentences``, ``has_repeat`` and ``passes`` (one Korean sentence, no repeated phrase)."""
    checks_df = outputs_df.withColumns(
        {
            "has_korean": wording.has_korean("translated"),
            "n_sentences": F.size(sentences("translated")),
            "has_repeat": wording.has_repeated_phrase("translated"),
        }
    )
    return checks_df.withColumn(
        "passes", expr("has_korean AND n_sentences = 1 AND NOT has_repeat")
    )


def measure_consistency(outputs_df: DataFrame) -> DataFrame:
    """Return the variant count and most frequent translation for each source a system translated more than once.

    Identical outputs are pre-aggregated, so the rows of a very common sentence are never shuffled to a single task.
    """
    normalized_df = outputs_df.dropna(subset=["input", "translated"]).select(
        "system",
        *(normalize_text(name).alias(name) for name in ("input", "translated")),
    )
    return (
        normalized_df.groupBy("system", "input", "translated")
        .count()
        .groupBy("system", "input")
        .agg(
            F.sum("count").alias("n_outputs"),
            count("*").alias("n_variants"),
            min_by("translated", struct(-col("count"), "translated")).alias(
                "top_translation"
            ),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .where("n_outputs > 1")
    )


def count_daily_errors(
    outputs_df: DataFrame, markers: Sequence[str] = COMMENTARY_MARKERS
) -> DataFrame:
    """Count empty outputs, commentary and number mismatches per system and UTC day. Also supports streaming."""
    flags_df = outputs_df.select(
        "system",
        utc_day("finished_at").alias("day"),
        (coalesce("translated", lit("")) == "").alias("empty"),
        wording.has_commentary("translated", markers).alias("commentary"),
        quantities.has_number_mismatch("input", "translated").alias("number_drift"),
    )
    error_counts = (
        count_if(name).alias(f"n_{name}")
        for name in ("empty", "commentary", "number_drift")
    )
    return flags_df.groupBy("system", "day").agg(
        count("*").alias("n_outputs"), *error_counts
    )


def sample_per_group(
    df: DataFrame, group_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, taking those with the lowest seeded hash of their unique ``key``.

    Each task emits only its local top ``size`` rows per group, which avoids shuffling entire groups.
    """
    sample_rank = row_number().over(
        Window.partitionBy(group_col).orderBy(xxhash64(lit(seed), key), key)
    )
    return df.withColumn("draw", sample_rank).where(col("draw") <= size).drop("draw")


def _with_register(outputs_df: DataFrame) -> DataFrame:
    return outputs_df.withColumn("register", wording.register("translated"))
