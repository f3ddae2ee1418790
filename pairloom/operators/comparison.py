"""Compare each system with a baseline on the sentence pairs that both translated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    first,
    isnotnull,
    lit,
    map_from_entries,
    map_values,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from pairloom.functions import bleu
from pairloom.operators import scoring
from pairloom.operators.alignment import Thesaurus
from pairloom.operators.latest import OUTPUT_KEY, OUTPUT_ORDER, get_latest_rows

# Prefix for baseline columns, regardless of the baseline system's name.
BASELINE_PREFIX = "base_"
# Comparisons are reported in points on a 0-100 scale.
SCORE_SCALE = 100
# Sentence scores that match to this many decimal places are treated as equal.
DECIMALS = 9


class MisalignedResultsError(ValueError):
    """Raised when result tables without ids do not contain the same test pairs in the same order."""


def pair_with_baseline(
    stats_df: DataFrame, baseline: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the baseline's ``value_cols`` to the latest row per pair and non-baseline system, dropping unscored rows.

    Rows are scored before pairing, so only metrics are shuffled, not text. After reruns are deduplicated, a pair has
    at most one row per system, which bounds the window partition size.
    """
    value_cols = list(dict.fromkeys(["output_id", *value_cols]))
    metrics_df = stats_df.select(
        *OUTPUT_KEY, "finished_at", *value_cols, isnotnull("output").alias("is_scored")
    )
    return _join_baseline(
        get_latest_rows(metrics_df, OUTPUT_KEY, OUTPUT_ORDER).where("is_scored"),
        baseline,
        value_cols,
    )


def compute_paired_statistics(
    outputs_df: DataFrame, thesaurus: Thesaurus | None, baseline: str
) -> DataFrame:
    """Compute per-row BLEU counts and ``meteor``, then apply ``pair_with_baseline``."""
    return pair_with_baseline(
        scoring.row_statistics(outputs_df, thesaurus),
        baseline,
        [*bleu.COUNTS, "meteor"],
    )


def bleu_gain() -> Column:
    """Return system BLEU minus baseline BLEU, in points, from the totals of ``compute_paired_statistics``."""
    return SCORE_SCALE * bleu.score() - SCORE_SCALE * bleu.score(BASELINE_PREFIX)


def compare(
    outputs_df: DataFrame, thesaurus: Thesaurus | None, baseline: str
) -> DataFrame:
    """Return each system's BLEU and METEOR, the baseline's scores on the same pairs, and the gains, all in points."""
    return _gains(compute_paired_statistics(outputs_df, thesaurus, baseline))


def count_wins_and_losses(
    outputs_df: DataFrame, thesaurus: Thesaurus | None, baseline: str
) -> DataFrame:
    """Count the pairs on which each system's METEOR is above, equal to and below the baseline's."""
    outcomes = (count.alias(name) for name, count in _build_outcome_counts().items())
    return (
        _compute_paired_meteor(outputs_df, thesaurus, baseline)
        .groupBy("system")
        .agg(F.count("*").alias("n_pairs"), *outcomes)
    )


def compare_by_position(
    results: Mapping[str, DataFrame], thesaurus: Thesaurus | None, baseline: str
) -> DataFrame:
    """Compute the ``compare`` and ``count_wins_and_losses`` metrics in one pass, matching records by position.

    ``results`` maps each system to a DataFrame of ``record_no``, translation and reference. Without ids, one missing
    record would shift all later ones, so alignment is validated before scoring. ``MisalignedResultsError`` reports the
    first position where a record is missing or its reference differs from the baseline's. Records without a reference
    are not compared.
    """
    if baseline not in results or len(results) < 2:
        raise ValueError(
            f"A comparison needs {baseline} and another system, not {', '.join(results) or 'nothing'}."
        )
    system_dfs = (
        df.select(
            col("record_no").alias("pair_id"),
            lit(system).alias("system"),
            *scoring.SCORED_COLUMNS,
        )
        for system, df in results.items()
    )
    combined_df = reduce(DataFrame.union, system_dfs)
    value_cols = [*bleu.COUNTS, "meteor"]
    _require_aligned(combined_df, list(results), baseline)
    metrics_df = scoring.row_statistics(
        scoring.with_reference(combined_df), thesaurus
    ).select(*OUTPUT_KEY, *value_cols)
    return _gains(
        _join_baseline(metrics_df, baseline, value_cols), **_build_outcome_counts()
    )


def find_top_regressions(
    outputs_df: DataFrame,
    thesaurus: Thesaurus | None,
    baseline: str,
    system: str,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` pairs with the largest METEOR drop from the baseline, including their texts.

    Ranking uses only ids and scores. The texts are joined back afterwards, for at most ``top_n`` pairs.
    """
    compared_df = outputs_df.where(col("system").isin(baseline, system))
    meteor_drop = F.round(col("base_meteor") - col("meteor"), DECIMALS)
    sort_cols = [meteor_drop.desc(), "pair_id"]
    regressions_df = (
        _compute_paired_meteor(compared_df, thesaurus, baseline)
        .where(meteor_drop > 0)
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    ranked_df = regressions_df.select(
        row_number()
        .over(Window.partitionBy("system").orderBy(*sort_cols))
        .alias("place"),
        "base_meteor",
        col("meteor").alias("tuned_meteor"),
        array("output_id", "base_output_id").alias("output_ids"),
    ).withColumn("output_id", explode("output_ids"))

    def get_system_text(system_name: str, text_col: str) -> Column:
        return F.max(when(col("system") == system_name, col(text_col)))

    return (
        compared_df.join(broadcast(ranked_df), "output_id")
        .groupBy("place", "pair_id", "base_meteor", "tuned_meteor")
        .agg(
            get_system_text(system, "input").alias("input"),
            get_system_text(baseline, "translated").alias("base"),
            get_system_text(system, "translated").alias("tuned"),
        )
        .select(
            "place", "pair_id", "input", "base", "tuned", "base_meteor", "tuned_meteor"
        )
    )


def _compute_paired_meteor(
    outputs_df: DataFrame, thesaurus: Thesaurus | None, baseline: str
) -> DataFrame:
    return pair_with_baseline(
        scoring.with_meteor(scoring.with_tokens(outputs_df), thesaurus),
        baseline,
        ["meteor"],
    )


def _join_baseline(
    scored_df: DataFrame, baseline: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the baseline's ``value_cols`` to the other systems' rows. Expects at most one row per pair and system."""
    is_baseline = col("system") == baseline
    baseline_row = first(when(is_baseline, struct(*value_cols)), ignorenulls=True).over(
        Window.partitionBy("pair_id")
    )
    return (
        scored_df.withColumn("baseline", baseline_row)
        .where(~is_baseline & isnotnull("baseline"))
        .selectExpr(
            *OUTPUT_KEY,
            *value_cols,
            *(f"baseline.{name} AS {BASELINE_PREFIX}{name}" for name in value_cols),
        )
    )


def _gains(paired_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate BLEU and METEOR per system, with the baseline scores and gains, followed by ``extra_aggs``."""
    totals_df = paired_df.groupBy("system").agg(
        F.count("*").alias("n_pairs"),
        *((SCORE_SCALE * avg(name)).alias(name) for name in ("meteor", "base_meteor")),
        *scoring.bleu_totals(),
        *scoring.bleu_totals(BASELINE_PREFIX),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return totals_df.select(
        "system",
        "n_pairs",
        (SCORE_SCALE * bleu.score()).alias("bleu"),
        (SCORE_SCALE * bleu.score(BASELINE_PREFIX)).alias("base_bleu"),
        bleu_gain().alias("bleu_gain"),
        "meteor",
        "base_meteor",
        (col("meteor") - col("base_meteor")).alias("meteor_gain"),
        *extra_aggs,
    )


def _build_outcome_counts() -> dict[str, Column]:
    delta = col("meteor") - col("base_meteor")
    tolerance = 10.0**-DECIMALS
    conditions = {
        "wins": delta > tolerance,
        "ties": F.abs(delta) <= tolerance,
        "losses": delta < -tolerance,
    }
    return {name: count_if(condition) for name, condition in conditions.items()}


def _require_aligned(
    combined_df: DataFrame, systems: Sequence[str], baseline: str
) -> None:
    """Validate that all systems have the same records and references. References are hashed before the shuffle."""
    hashes_df = combined_df.select(
        "pair_id", struct("system", xxhash64("output")).alias("entry")
    )
    positions_df = hashes_df.groupBy("pair_id").agg(
        map_from_entries(collect_list("entry")).alias("references")
    )
    is_aligned = (size("references") == len(systems)) & (
        size(array_distinct(map_values("references"))) == 1
    )
    if first_mismatch := positions_df.where(~is_aligned).orderBy("pair_id").first():
        record_no, references = first_mismatch
        if missing_systems := [
            system for system in systems if system not in references
        ]:
            raise MisalignedResultsError(
                f"Record {record_no} is missing from the results of {', '.join(missing_systems)}."
            )
        mismatched_systems = ", ".join(
            system for system in systems if references[system] != references[baseline]
        )
        raise MisalignedResultsError(
            f"Record {record_no} has another reference for {mismatched_systems} than for {baseline}."
        )
