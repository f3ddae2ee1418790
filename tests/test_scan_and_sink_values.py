"""Check scans, renames and sinks against plain Python and the standard library CSV reader."""

import csv
import io
from collections import Counter
from pathlib import Path

import pytest

from pairloom.plans import steps
from tests.support import load

PAIR_COLUMNS = ("pair_id", "input", "output")


def values(rows, *columns):
    return Counter(tuple(row[column] for column in columns) for row in rows)


def to_csv_fields(row_counts):
    """Convert values to strings and nulls to empty strings, matching the output of Python's CSV reader."""
    return Counter(
        tuple("" if value is None else str(value) for value in row)
        for row in row_counts.elements()
    )


def read_partitioned_csv(directory):
    for path in Path(directory).rglob("part-*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            yield from (
                {**record, "split": path.parent.name.removeprefix("split=")}
                for record in csv.DictReader(file)
            )


def parse_valid_records(files, columns):
    for file in files:
        buffer = io.StringIO(
            file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = list(filter(None, csv.reader(buffer))) or [[]]
        for record_no, record in enumerate(records, 1):
            if set(columns) <= set(header) and len(record) == len(header):
                yield file["file_id"], file["split"], record_no, *(
                    record[header.index(name)] or None for name in columns
                )


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (steps.scan_csv, "corpus_files", ("domain", "en", "ko")),
        (steps.scan_csv_splits, "pair_files", PAIR_COLUMNS[1:]),
    ],
)
def test_each_input_file_is_parsed_with_its_own_header(
    spark, sample_dir, job, table, columns
):
    actual = values(
        job(spark, sample_dir).collect(), "file_id", "split", "record_no", *columns
    )
    assert actual and actual == Counter(
        parse_valid_records(load(sample_dir, table), columns)
    )
