"""Tests for the output, reporting and input validation of the preparation and intake jobs."""

import logging
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairloom.plans import intake, preparation
from pairloom.sources.tables import MissingColumnError
from tests.support import assert_same_rows, load, write_tables


def to_csv_rows(rows, columns):
    return [
        tuple("" if row[name] is None else str(row[name]) for name in columns)
        for row in rows
    ]


def test_raw_files_without_ids_can_be_preprocessed_and_cleansed(spark, tmp_path):
    test_set = pa.table(
        {"kor": ["양쪽 폐는  깨끗하게 보인다."], "eng": ["The lungs are clear."]}
    )
    data_dir = write_tables(tmp_path, test_corpus=test_set)
    (tmp_path / "tech_corpus.csv/split=train").mkdir(parents=True)
    (tmp_path / "tech_corpus.csv/split=train/a.csv").write_bytes(
        "ko,en,domain\n늑골,NA,의학\n축,shaft,기계\n".encode()
    )
    expected_test_row = ("test", "The lungs are clear.", "양쪽 폐는 깨끗하게 보인다.")

    def run_preprocessing(**options):
        return preparation.preprocess_corpora(spark, data_dir, **options).drop(
            "pair_id"
        )

    assert_same_rows(
        run_preprocessing(na_values=["NA"]),
        [("train", "nan", "늑골"), expected_test_row],
    )
    assert_same_rows(run_preprocessing(min_chars=10), [expected_test_row])


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (preparation.prepare_domain_corpus, "tech_corpus", "domain"),
        (preparation.prepare_domain_corpus, "tech_corpus", "ko"),
        (preparation.prepare_test_corpus, "test_corpus", "eng"),
        (preparation.preprocess_corpora, "test_corpus", "kor"),
    ],
)
def test_missing_column_raises_before_writing_output(
    spark, tiny_dir, tmp_path, out_dir, job, table, column
):
    tables = {
        name: pq.read_table(f"{tiny_dir}/{name}.parquet")
        for name in ("tech_corpus", "test_corpus")
    }
    data_dir = write_tables(
        tmp_path / "in", **{**tables, table: tables[table].drop_columns(column)}
    )
    with pytest.raises(MissingColumnError, match=f"lacks {column}"):
        job(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_split_assignment_depends_only_on_text_and_seed(spark, tiny_dir, tmp_path):
    def get_split_assignments(data_dir, seed=42):
        split_df = preparation.split_train_validation(spark, data_dir, seed=seed)
        return {row.input: row.split for row in split_df.collect()}

    reindexed_subset = [
        {**row, "pair_id": i}
        for i, row in enumerate(load(tiny_dir, "tech_corpus")[::-2])
    ]
    full_assignments = get_split_assignments(tiny_dir)
    assert (
        get_split_assignments(
            write_tables(tmp_path, tech_corpus=reindexed_subset)
        ).items()
        <= full_assignments.items()
    )
    assert get_split_assignments(tiny_dir, seed=1) != full_assignments
