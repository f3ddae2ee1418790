"""Scalability tests: scans and shuffles in physical plans, and handling of long texts."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import xxhash64

from pairloom.operators import layout
from pairloom.plans import (
    encoding,
    evaluation,
    intake,
    preparation,
    review,
    steps,
    translation,
)
from tests import awkward
from tests.support import write_tables


@pytest.fixture
def plan_of(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that gets a job's physical plan as if its input were large enough to skip repartitioning."""
    monkeypatch.setattr(layout, "MIN_TASK_BYTES", 1 << 40)

    def explain(job):
        result = job(spark, tiny_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, name):
    """Return the details of each plan node whose operator matches the ``name`` regex."""
    return re.findall(
        rf"^\(\d+\) {name}\b(.*?)(?=^\(\d+\) |\Z)", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    ("job", "shuffles", "python_steps"),
    [
        (preparation.prepare_domain_corpus, 0, 0),
        (intake.validate_corpus_files, 0, 0),
        (steps.scan_csv, 0, 0),
        (encoding.trainable_prompts, 0, 0),
        (encoding.preview_splits, 0, 0),
        (encoding.tokenize_corpus, 0, 1),
        (encoding.truncation_report, 1, 1),
        (translation.decode_generations, 1, 1),
        (evaluation.bleu_ngram_stats, 0, 0),
        (evaluation.corpus_bleu, 1, 0),
        (evaluation.meteor_alignment, 0, 1),
        (evaluation.corpus_meteor, 1, 1),
        (evaluation.evaluate_translations, 1, 1),
        (evaluation.compare_systems, 3, 1),
        (review.flag_quantity_drift, 0, 0),
        (review.rescore_without_commentary, 1, 0),
        (review.term_accuracy, 1, 0),
    ],
)
def test_shuffle_and_python_udf_counts(plan_of, job, shuffles, python_steps):
    plan = plan_of(job)
    assert (len(nodes(plan, "Exchange")), len(nodes(plan, "ArrowEvalPython"))) == (
        shuffles,
        python_steps,
    )
    assert not nodes(
        plan, "(?:BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin)"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    [scan] = nodes(plan_of(encoding.trainable_prompts), "Scan")
    assert "StringContains(domain," in scan and "In(split, [train,validation])" in scan
    assert "source_id" not in scan and "subdomain" not in scan


@pytest.mark.parametrize(
    "job",
    [
        evaluation.compare_systems,
        evaluation.scores_by_section,
        evaluation.gain_confidence_interval,
        review.register_shift,
    ],
)
def test_text_columns_are_not_shuffled(plan_of, job):
    for exchange in nodes(plan_of(job), "Exchange"):
        assert not re.search(
            r"\b(input|output|translated|hyp_tokens|ref_tokens)#", exchange
        )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.evaluate_translations,
        evaluation.missed_ngrams,
        evaluation.system_win_loss,
    ],
)
def test_hypothesis_and_reference_are_each_tokenized_once(plan_of, job):
    assert plan_of(job).count("&quot;") == 2


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert any(
        "Partial" in node
        for node in nodes(plan_of(evaluation.missed_ngrams), "WindowGroupLimit")
    )


def test_table_of_unknown_size_is_measured_before_broadcast(spark):
    words_df = spark.createDataFrame([("x" * 100,)] * 10, "word string")
    assert layout.is_small(words_df, limit=2000) and not layout.is_small(
        words_df, limit=1000
    )


@pytest.mark.parametrize(
    ("master", "settings", "megabytes"),
    [
        ("local[8]", {}, 128),
        ("yarn", {"spark.executor.memory": "16G", "spark.executor.cores": "4"}, 4096),
        ("yarn", {"spark.executor.memory": "512mb"}, 512),
        ("local-cluster[4,2,4096]", {"spark.executor.memory": "2g"}, 1024),
    ],
)
def test_heap_per_core_is_derived_from_spark_conf(master, settings, megabytes):
    context = SimpleNamespace(
        master=master, defaultParallelism=8, getConf=lambda: settings
    )
    assert (
        layout.get_heap_bytes_per_core(SimpleNamespace(sparkContext=context))
        == megabytes << 20
    )


def test_expensive_expression_is_not_inlined_into_filter(spark, capsys):
    layout.with_columns_once(spark.range(3), {"id": xxhash64("id")}).where(
        "id > 0"
    ).explain()
    assert capsys.readouterr().out.count("xxhash64") == 1


def test_csv_with_large_fields_and_many_records_is_fully_parsed(spark, tmp_path):
    records = [
        ["input", "output"],
        ['a "b",\r\n' * 100_000, "c" * 500_000],
        *([str(i), "폐"] for i in range(50_000)),
    ]
    data_dir = write_tables(
        tmp_path, pair_files=[(1, "large.csv", "train", awkward.to_csv_text(records))]
    )
    assert [
        [row.input, row.output]
        for row in steps.scan_csv_splits(spark, data_dir).collect()
    ] == records[1:]
