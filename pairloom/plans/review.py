"""Jobs that detect medical translation errors missed by metrics and prepare translations for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, bool_or, col

from pairloom.functions.quantities import UNITS
from pairloom.functions.wording import COMMENTARY_MARKERS
from pairloom.operators import review, terminology
from pairloom.operators.latest import pivot_latest_by_system
from pairloom.operators.layout import broadcast_if_small, repartition_if_small
from pairloom.plans.evaluation import BASELINE, TUNED
from pairloom.plans.preparation import read_radiology_pairs
from pairloom.sources.folders import make_unique_path, store
from pairloom.sources.tables import read_table


def side_by_side(
    spark: SparkSession,
    data_dir: str,
    systems: Sequence[str] = (BASELINE, TUNED, "tuned_early", "tuned_greedy"),
) -> DataFrame:
    """Return every test pair with its latest translations, pivoted to one column per listed system."""
    translations_df = pivot_latest_by_system(
        _read_system_outputs(spark, data_dir), systems
    )
    return read_radiology_pairs(spark, data_dir).join(
        translations_df, "pair_id", "left"
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    systems: Sequence[str] = (BASELINE, TUNED),
    per_section: int = 25,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible review sample of the pairs translated by all listed systems, stratified by report section.

    Sampling uses only the ids, which are then saved. Text columns are joined back for the sampled pairs only.
    """
    outputs_df = _read_system_outputs(spark, data_dir).where(
        col("system").isin(*systems)
    )
    pairs_df = read_radiology_pairs(spark, data_dir, keep=["pair_id", "section"])
    has_all_systems = array_min(
        array(*(bool_or(col("system") == name) for name in systems))
    )
    eligible_df = (
        outputs_df.groupBy("pair_id")
        .agg(has_all_systems.alias("has_all"))
        .where("has_all")
    )
    candidates_df = pairs_df.join(eligible_df, "pair_id", "left_semi")
    sampled_df = review.sample_per_group(
        candidates_df, "section", "pair_id", per_section, seed
    )
    saved_ids_df = store(
        sampled_df.select("pair_id"),
        f"{out_dir or make_unique_path(spark, 'reading-sample')}/drawn_pairs.parquet",
    )
    sampled_ids_df = broadcast_if_small(saved_ids_df)
    translations_df = pivot_latest_by_system(
        outputs_df.join(sampled_ids_df, "pair_id", "left_semi"), systems
    )
    return pairs_df.join(sampled_ids_df, "pair_id", "left_semi").join(
        translations_df, "pair_id", "left"
    )


def flag_quantity_drift(
    spark: SparkSession, data_dir: str, units: Sequence[str] = UNITS
) -> DataFrame:
    """Flag translations that change, omit or add a number or unit."""
    flagged_df = review.with_quantity_drift(
        repartition_if_small(_read_system_outputs(spark, data_dir)), units
    )
    return flagged_df.select(
        "output_id",
        "source_quantities",
        "translated_quantities",
        "drift",
        "number_drift",
    )


def unit_changes(
    spark: SparkSession, data_dir: str, units: Sequence[str] = UNITS
) -> DataFrame:
    """Count source-to-translation unit mappings per system, including preserved and dropped units."""
    return review.count_unit_changes(
        repartition_if_small(_read_system_outputs(spark, data_dir)), units
    )


def flag_extra_commentary(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = COMMENTARY_MARKERS
) -> DataFrame:
    """Flag outputs with trailing model commentary and strip it from the translation."""
    flagged_df = review.with_commentary(_read_system_outputs(spark, data_dir), markers)
    return flagged_df.select(
        "output_id", "system", "has_commentary", "translation_only"
    )


def rescore_without_commentary(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = COMMENTARY_MARKERS
) -> DataFrame:
    """Compute each system's commentary rate and its BLEU with and without commentary."""
    return review.measure_commentary_impact(
        _read_system_outputs(spark, data_dir), markers
    )


def register_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's share of polite and plain endings. Korean medical writing uses the plain register."""
    return review.compute_register_shares(_read_system_outputs(spark, data_dir))


def register_shift(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE, system: str = TUNED
) -> DataFrame:
    """Count register transitions between the baseline and tuned translations of the same pairs."""
    return review.compute_register_shifts(
        _read_system_outputs(spark, data_dir), baseline, system
    )


def flag_sentence_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each output is a single Korean sentence with no repetition, as the prompt requires."""
    flagged_df = review.with_sentence_form(
        repartition_if_small(_read_system_outputs(spark, data_dir))
    )
    return flagged_df.select(
        "output_id", "has_korean", "n_sentences", "has_repeat", "passes"
    )


def term_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each system uses an accepted translation of each glossary term."""
    return terminology.compute_term_accuracy(
        repartition_if_small(_read_system_outputs(spark, data_dir)),
        read_table(spark, data_dir, "glossary"),
    )


def flag_invented_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the medical terms in each translation that have no match in the source and may be hallucinated findings."""
    glossary_df = read_table(spark, data_dir, "glossary")
    stems_df = read_table(spark, data_dir, "word_stems")
    return terminology.find_hallucinated_terms(
        repartition_if_small(_read_system_outputs(spark, data_dir)),
        glossary_df,
        stems_df,
        key="output_id",
    )


def translation_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each system's translations of the same source vary due to sampling."""
    return review.measure_consistency(
        repartition_if_small(_read_system_outputs(spark, data_dir))
    )


def _read_system_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "system_outputs", required=["translated"])
