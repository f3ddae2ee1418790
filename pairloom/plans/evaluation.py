"""Jobs that score translations against their references and compare systems.

Single-system scores use every row, including reruns, and range from 0 to 1. Comparisons use only the latest row per
pair and system.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, coalesce, col, length, lit, when

from pairloom.functions import bleu
from pairloom.operators import bootstrap, comparison, scoring
from pairloom.operators.alignment import Thesaurus
from pairloom.operators.bootstrap import RESAMPLES
from pairloom.operators.comparison import BASELINE_PREFIX, SCORE_SCALE
from pairloom.operators.scoring import SCORED_COLUMNS
from pairloom.sources.csv_lines import UTF_8
from pairloom.sources.csv_tables import CsvTable
from pairloom.sources.folders import list_dir, make_unique_path, scratch_folder, store
from pairloom.sources.tables import is_csv, read_table, require_columns, open_single_csv

BASELINE, TUNED = "base", "tuned"


def read_outputs(
    spark: SparkSession, data_dir: str, table: str = "system_outputs"
) -> DataFrame:
    """Read a table of translations and their references."""
    return read_table(spark, data_dir, table, required=SCORED_COLUMNS)


def read_thesaurus(spark: SparkSession, data_dir: str) -> Thesaurus:
    """Read the stem and synonym lookup tables used by METEOR."""
    stems = read_table(spark, data_dir, "word_stems", required=["word", "stem"])
    return Thesaurus(
        stems,
        read_table(spark, data_dir, "word_synonyms", required=["stem", "synonym"]),
    )


def evaluate_translations(
    spark: SparkSession,
    data_dir: str,
    table: str = "system_outputs",
    by: Sequence[str] = ("system",),
    exact_only: bool = False,
    quarantine: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Score a Parquet or CSV table of results with corpus BLEU and mean METEOR.

    An empty ``by`` scores the table as a whole. With ``exact_only``, the stem and synonym tables are not required.
    Even a single CSV file is parsed and scored in parallel. A record that has the wrong field count or is invalid in
    ``encoding`` raises an error, unless a ``quarantine`` directory is given.
    """
    results = read_table(
        spark, data_dir, table, SCORED_COLUMNS, quarantine=quarantine, encoding=encoding
    )
    return scoring.evaluate(
        results, None if exact_only else read_thesaurus(spark, data_dir), by
    )


def metric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word and punctuation tokens that the metrics use for each translation and reference."""
    return scoring.with_tokens(read_outputs(spark, data_dir)).select(
        "output_id", "hyp_tokens", "ref_tokens"
    )


def bleu_ngram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each translation's clipped 1- to 4-gram matches, which can be summed to compute BLEU for any subset."""
    return scoring.compute_ngram_statistics(
        read_outputs(spark, data_dir), key="output_id"
    )


def corpus_bleu(
    spark: SparkSession,
    data_dir: str,
    table: str = "system_outputs",
    by: Sequence[str] = ("system",),
) -> DataFrame:
    """Compute corpus BLEU, precisions, brevity penalty and lengths per system, or overall if ``by`` is empty."""
    return scoring.build_bleu_report(read_outputs(spark, data_dir, table), by)


def score_result_file(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    quarantine: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Report METEOR, BLEU and the BLEU components for a CSV with ``translated`` and ``output`` columns.

    ``path`` defaults to ``data_dir/results.csv``; the file may be of any size. Records with an empty reference are
    counted but not scored. A malformed record raises an error, unless a ``quarantine`` directory is given.
    """
    path = path or f"{data_dir}/results.csv"
    csv_table = require_columns(CsvTable(spark, path, encoding), SCORED_COLUMNS, path)
    with scratch_folder(spark, "result-records") as scratch_dir:
        report = scoring.build_full_report(
            csv_table.read(scratch_dir, quarantine=quarantine),
            read_thesaurus(spark, data_dir),
        )
        return store(report, make_unique_path(spark, "report"))


def meteor_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word alignment between each translation and its reference, with the stage of each match."""
    return scoring.get_aligned_words(
        read_outputs(spark, data_dir), read_thesaurus(spark, data_dir), key="output_id"
    )


def sentence_meteor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each translation's METEOR score and its underlying counts."""
    tokenized = scoring.with_tokens(
        scoring.with_reference(read_outputs(spark, data_dir))
    )
    scored = scoring.with_meteor(tokenized, read_thesaurus(spark, data_dir))
    return scored.select(
        "output_id", "hyp_len", "ref_len", "matches", "chunks", "meteor"
    )


def corpus_meteor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's mean METEOR and the contribution of stem and synonym matches."""
    return scoring.build_meteor_report(
        read_outputs(spark, data_dir), read_thesaurus(spark, data_dir), by=["system"]
    )


def scores_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each system per report section. Unknown pairs and pairs without a section are grouped under null."""
    outputs = scoring.with_reference(read_outputs(spark, data_dir))
    sections = read_table(spark, data_dir, "test_corpus").select("pair_id", "section")
    statistics = scoring.row_statistics(outputs, read_thesaurus(spark, data_dir))
    # Pre-aggregate so the join processes one row per pair and system, regardless of the number of reruns.
    pair_stats = scoring.sum_statistics(statistics, ["pair_id", "system"])
    return scoring.score_groups(
        pair_stats.join(sections, "pair_id", "left"), ["system", "section"]
    ).drop("length_ratio")


def scores_by_length(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = (0, 50, 100, 200, 400)
) -> DataFrame:
    """Compute scores and length ratio per system and source-length bucket; ``min_chars`` is the lower bound."""
    source_length = coalesce(length("input"), lit(0))
    bucket = array_max(
        array(*(when(source_length >= bound, bound) for bound in bounds))
    )
    outputs = scoring.with_reference(read_outputs(spark, data_dir)).withColumn(
        "min_chars", bucket
    )
    statistics = scoring.row_statistics(outputs, read_thesaurus(spark, data_dir))
    return scoring.score_groups(statistics, ["system", "min_chars"])


def missed_ngrams(
    spark: SparkSession, data_dir: str, orders: Sequence[int] = (1, 2), top: int = 50
) -> DataFrame:
    """Return the reference n-grams (unigrams and bigrams by default) that each system misses most often."""
    return scoring.find_most_missed_ngrams(
        read_outputs(spark, data_dir), ["system"], orders, top
    )


def compare_systems(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE
) -> DataFrame:
    """Compute each system's gain over the baseline in BLEU and METEOR points, on the pairs that both translated."""
    return comparison.compare(
        read_outputs(spark, data_dir), read_thesaurus(spark, data_dir), baseline
    )


def compare_result_files(
    spark: SparkSession,
    data_dir: str,
    paths: Mapping[str, str] | None = None,
    baseline: str = BASELINE,
    encoding: str = UTF_8,
) -> DataFrame:
    """Compare result files without ids by record position, reporting gains over the baseline, wins, ties and losses.

    Each system has one CSV file of any size, with ``translated`` and ``output`` for the same test pairs in the same
    order. ``paths`` maps systems to files and defaults to ``data_dir/results/SYSTEM.csv``. Misaligned files and
    malformed records raise an error.
    """
    if paths is None:
        file_names = list(filter(is_csv, list_dir(spark, f"{data_dir}/results")))
        paths = {
            name.rpartition(".csv")[0]: f"{data_dir}/results/{name}"
            for name in file_names
        }
        if len(paths) < len(file_names):
            raise ValueError(
                f"A system has more than one file among {', '.join(file_names)}."
            )
    csv_tables = {
        system: open_single_csv(spark, path, SCORED_COLUMNS, encoding)
        for system, path in paths.items()
    }
    position_col = f"position_{uuid.uuid4().hex}"
    with scratch_folder(spark, "result-records") as scratch_dir:
        columns = col(position_col).alias("record_no"), *SCORED_COLUMNS
        results = {
            system: table.read(scratch_dir, position=position_col).select(*columns)
            for system, table in csv_tables.items()
        }
        report = comparison.compare_by_position(
            results, read_thesaurus(spark, data_dir), baseline
        )
        return store(report, make_unique_path(spark, "comparison"))


def system_win_loss(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE
) -> DataFrame:
    """Count each system's per-pair wins, ties and losses against the baseline by METEOR."""
    return comparison.count_wins_and_losses(
        read_outputs(spark, data_dir), read_thesaurus(spark, data_dir), baseline
    )


def largest_regressions(
    spark: SparkSession,
    data_dir: str,
    baseline: str = BASELINE,
    system: str = TUNED,
    top: int = 100,
) -> DataFrame:
    """Return the pairs with the largest METEOR drop from the baseline, with both translations for review."""
    outputs = read_outputs(spark, data_dir)
    return comparison.find_top_regressions(
        outputs, read_thesaurus(spark, data_dir), baseline, system, top
    )


def bleu_confidence_interval(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, seed: int = 42
) -> DataFrame:
    """Compute each system's corpus BLEU with a 95% bootstrap confidence interval for test-set sampling error."""
    bleu_counts = scoring.with_bleu_counts(
        scoring.with_tokens(scoring.with_reference(read_outputs(spark, data_dir)))
    )
    sums = bootstrap.compute_resampled_sums(
        bleu_counts, "system", "output_id", bleu.COUNTS, resamples, seed
    )
    scores = bootstrap.compute_confidence_intervals(
        sums, "system", {"bleu": bleu.score()}
    )
    return scores.toDF("system", "n_scored", "bleu", "ci_low", "ci_high")


def gain_confidence_interval(
    spark: SparkSession,
    data_dir: str,
    baseline: str = BASELINE,
    resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute each system's gains over the baseline with 95% paired-bootstrap confidence intervals.

    A gain whose interval includes 0 is not statistically significant.
    """
    paired = comparison.compute_paired_statistics(
        read_outputs(spark, data_dir), read_thesaurus(spark, data_dir), baseline
    )
    deltas = paired.withColumn("meteor_lead", col("meteor") - col("base_meteor"))
    value_cols = [
        *bleu.COUNTS,
        *(BASELINE_PREFIX + name for name in bleu.COUNTS),
        "meteor_lead",
    ]
    sums = bootstrap.compute_resampled_sums(
        deltas, "system", "pair_id", value_cols, resamples, seed
    )
    gains = {
        "bleu": comparison.bleu_gain(),
        "meteor": SCORE_SCALE * col("meteor_lead") / col("n_rows"),
    }
    column_mapping = {"n_rows": "n_pairs", "bleu": "bleu_gain", "meteor": "meteor_gain"}
    return bootstrap.compute_confidence_intervals(
        sums, "system", gains
    ).withColumnsRenamed(column_mapping)
