"""Check BLEU, METEOR and their confidence intervals against hand-computed values and plain Python."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pairloom.operators import bootstrap, scoring
from pairloom.operators.alignment import Thesaurus
from pairloom.plans import evaluation
from pairloom.sources.tables import MissingColumnError, read_table
from tests import awkward
from tests.support import assert_same_rows, load, collect_rows, write_tables

HAND_COMPUTED_CASES = [
    (
        "the lungs are clear on both sides",
        "the lungs are clear on both sides",
        0.998542,
    ),
    ("no acute fracture is seen", "no acute rib fracture is seen today", 0.711765),
    ("the the the the", "the heart and the aorta", 0.204082),
    ("stable", "unchanged appearance", 0.0),
    ("우측 폐에 작은 결절이 보입니다", "우측 폐에 작은 결절이 보인다", 0.793750),
]
HAND_COMPUTED_BLEU = (
    0.555778,
    18 / 22,
    12 / 17,
    8 / 13,
    5 / 9,
    0.833753,
    22 / 26,
    22,
    26,
)


def test_scores_match_hand_computed_values(spark):
    results_df = spark.createDataFrame(
        HAND_COMPUTED_CASES, "translated string, output string, expected double"
    )

    report = scoring.build_bleu_report(results_df).first()
    assert report == pytest.approx(HAND_COMPUTED_BLEU, abs=1e-6)
    for row in scoring.with_meteor(scoring.with_tokens(results_df), None).collect():
        assert row.meteor == pytest.approx(row.expected, abs=1e-6)


def test_result_csv_is_scored_at_corpus_level(spark, tmp_path):
    records = [
        ("output", "translated"),
        *((output, translated) for translated, output, _ in HAND_COMPUTED_CASES),
        ("", "x"),
    ]
    (tmp_path / "results.csv").write_text(
        awkward.to_csv_text(records), encoding="utf-8"
    )
    scores_df = evaluation.evaluate_translations(
        spark, str(tmp_path), table="results", by=(), exact_only=True
    )
    assert scores_df.first() == pytest.approx((5, 1, 0.555778, 0.541628), abs=1e-6)
    report = evaluation.corpus_bleu(
        spark, str(tmp_path), table="results", by=()
    ).first()
    assert report == pytest.approx(HAND_COMPUTED_BLEU, abs=1e-6)
    data_dir = write_tables(tmp_path, word_stems=[], word_synonyms=[])
    report = evaluation.score_result_file(spark, data_dir).first()
    assert report == pytest.approx((5, 1, 0.541628, *HAND_COMPUTED_BLEU), abs=1e-6)

    (tmp_path / "results.csv").write_text('translated,output\n,\nx,""\n')
    assert collect_rows(evaluation.score_result_file(spark, data_dir)) == [
        (0, 2, *[None] * 8, 0, 0)
    ]
    (tmp_path / "results.csv").write_text("translated\nx\n")
    with pytest.raises(MissingColumnError, match="lacks output"):
        evaluation.score_result_file(spark, data_dir)


def test_scoring_requires_translated_and_output_columns(spark, tiny_dir):
    with pytest.raises(MissingColumnError, match="lacks translated, output"):
        evaluation.evaluate_translations(spark, tiny_dir, table="test_corpus")


def test_empty_table_returns_null_scores(spark):
    empty_df = spark.createDataFrame([], "translated string, output string")
    assert collect_rows(scoring.evaluate(empty_df, None)) == [(0, 0, None, None)]


def test_scores_match_with_and_without_broadcast(spark, tiny_dir):
    thesaurus = Thesaurus(
        read_table(spark, tiny_dir, "word_stems"),
        read_table(spark, tiny_dir, "word_synonyms"),
        0,
    )
    scores_df = scoring.evaluate(
        read_table(spark, tiny_dir, "system_outputs"), thesaurus, ["system"]
    )
    assert_same_rows(scores_df, evaluation.evaluate_translations(spark, tiny_dir))


def compute_bootstrap_totals(rows, resamples=4000):
    """Return the column sums of each standard bootstrap resample (``len(rows)`` rows drawn with replacement)."""
    rows = np.array(rows, dtype=float)
    return (
        np.random.default_rng(0).multinomial(
            len(rows), [1 / len(rows)] * len(rows), resamples
        )
        @ rows
    )


def assert_interval_near(low, high, scores):
    expected_low, expected_high = np.percentile(scores, [2.5, 97.5])
    assert (low, high) == pytest.approx(
        (expected_low, expected_high), abs=(expected_high - expected_low) / 8
    )


@pytest.mark.parametrize(
    "job", [evaluation.bleu_confidence_interval, evaluation.gain_confidence_interval]
)
def test_confidence_intervals_depend_on_seed_but_not_row_order(
    spark, tiny_dir, tmp_path, job
):
    reversed_tables = {
        name: load(tiny_dir, name)[::-1]
        for name in ("system_outputs", "word_stems", "word_synonyms")
    }
    baseline = sorted(job(spark, tiny_dir).collect())
    assert (
        sorted(job(spark, write_tables(tmp_path, **reversed_tables)).collect())
        == baseline
    )
    assert sorted(job(spark, tiny_dir, seed=1).collect()) != baseline


def test_sums_are_complete_when_groups_exceed_per_task_limit(spark):
    df = spark.range(0, 24_000, 1, 1).selectExpr("id", "string(id % 300) AS system")
    original_sums_df = bootstrap.compute_resampled_sums(
        df, "system", "id", ["id"], resamples=4
    ).where("resample = 0")
    assert_same_rows(
        original_sums_df.drop("resample"),
        [(str(k), 80, sum(range(k, 24_000, 300))) for k in range(300)],
    )


def test_resample_sizes_are_poisson_and_independent_of_partitioning(spark):
    def get_resample_sizes(num_partitions):
        df = spark.range(0, 30_000, 1, num_partitions).withColumn("system", lit("a"))
        sums_df = bootstrap.compute_resampled_sums(df, "system", "id", ["id"])
        return [row.n_rows for row in sums_df.orderBy("resample").collect()]

    original_size, *sizes = get_resample_sizes(1)
    assert get_resample_sizes(7) == [original_size, *sizes]
    assert original_size == 30_000 and len(sizes) == bootstrap.RESAMPLES
    assert np.mean(sizes) == pytest.approx(30_000, rel=1e-3) and np.var(
        sizes
    ) == pytest.approx(30_000, rel=0.1)
