"""Test system comparison using result files without IDs. All translations are synthetic."""

import gzip
import random
from unittest.mock import Mock

import pytest

from pairloom.operators import scoring
from pairloom.operators.comparison import MisalignedResultsError, compare_by_position
from pairloom.plans.evaluation import compare_result_files
from pairloom.sources.tables import MissingColumnError
from tests.support import write_tables
from tests.test_csv_tables import save


def make_results_df(spark, references):
    rows = [
        (record_no, "폐", reference)
        for record_no, reference in enumerate(references, 1)
    ]
    return spark.createDataFrame(
        rows, "record_no long, translated string, output string"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("references", "message"),
    [
        (["a", "b", "c"], "Record 2 has another reference for tuned than for base"),
        (
            ["a", None, "c", "b"],
            "Record 3 has another reference for tuned than for base",
        ),
        (["a", None, "b"], "Record 4 is missing from the results of tuned"),
        (
            ["a", None, "b", "c", "c"],
            "Record 5 is missing from the results of base, early",
        ),
    ],
)
def test_misaligned_results_raise_before_scoring(
    spark, monkeypatch, references, message
):
    baseline_df = make_results_df(spark, ["a", None, "b", "c"])
    monkeypatch.setattr(scoring, "row_statistics", Mock(side_effect=AssertionError))
    with pytest.raises(MisalignedResultsError, match=message):
        compare_by_position(
            {
                "base": baseline_df,
                "tuned": make_results_df(spark, references),
                "early": baseline_df,
            },
            None,
            "base",
        )


@pytest.mark.parametrize("references", [[], [None]])
def test_comparison_is_empty_without_references(spark, references):
    results = dict.fromkeys(["base", "tuned"], make_results_df(spark, references))
    assert compare_by_position(results, None, "base").collect() == []


@pytest.mark.parametrize(
    ("headers", "error", "message"),
    [
        ({}, ValueError, "needs base and another system, not nothing"),
        (
            {"base.csv": "output,translated", "tuned.csv": "output"},
            MissingColumnError,
            "lacks translated",
        ),
        ({"base.csv": "", "base.csv.gz": ""}, ValueError, "more than one file"),
    ],
)
def test_invalid_result_files_raise_descriptive_errors(
    spark, tmp_path, headers, error, message
):
    for name, header in headers.items():
        save(tmp_path / "results" / name, header)
    with pytest.raises(error, match=message):
        compare_result_files(
            spark, write_tables(tmp_path, word_stems=[], word_synonyms=[])
        )
