"""Test helpers for writing small tables, reading results without Spark, and comparing rows."""

import csv
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FILE_COLUMNS = {"file_id": _ID, "file_name": _TEXT, "split": _TEXT, "content": _TEXT}
COLUMNS = {
    "tech_corpus": {"pair_id": _ID, "source_id": _ID}
    | dict.fromkeys(["split", "domain", "subdomain", "en", "ko"], _TEXT),
    "test_corpus": {"pair_id": _ID, "kor": _TEXT, "eng": _TEXT, "section": _TEXT},
    "corpus_files": _FILE_COLUMNS,
    "pair_files": _FILE_COLUMNS,
    "clinical_notes": {
        "note_id": _ID,
        "patient_id": _ID,
        "category": _TEXT,
        "charted_at": _TIME,
        "text": _TEXT,
    },
    "generations": {
        "generation_id": _ID,
        "note_id": _ID,
        "system": _TEXT,
        "prompt_len": pa.int32(),
        "token_ids": pa.list_(_ID),
        "started_at": _TIME,
        "finished_at": _TIME,
    },
    "system_outputs": {"output_id": _ID, "pair_id": _ID}
    | dict.fromkeys(["system", "input", "output", "translated"], _TEXT)
    | {"finished_at": _TIME},
    "glossary": {"term": _TEXT, "korean": _TEXT, "variants": pa.list_(_TEXT)},
    "word_stems": {"word": _TEXT, "stem": _TEXT},
    "word_synonyms": {"stem": _TEXT, "synonym": _TEXT},
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}


def to_arrow_table(name, rows):
    """Convert dicts, or tuples in column order, to an Arrow table with the named input table's schema."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))


def write_tables(folder, **tables):
    """Write the input tables to ``folder`` as Parquet files and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def load(data_dir, name):
    """Read a Parquet input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_stems_and_synonyms(data_dir):
    """Return a word-to-stem mapping and a set of (stem, synonym) pairs."""
    stems = {row["word"]: row["stem"] for row in load(data_dir, "word_stems")}
    return stems, {
        (row["stem"], row["synonym"]) for row in load(data_dir, "word_synonyms")
    }


def read_csv_rows(folder):
    """Recursively read all CSV part files under ``folder`` with the standard library's CSV reader."""
    csv.field_size_limit(1 << 30)
    rows = []
    for path in sorted(Path(folder).rglob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def evaluate_column_function(spark, column_fn, values, kind="string"):
    """Apply a column function to values of Spark SQL type ``kind`` and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def collect_rows(table):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (_listed(actual), _listed(expected))
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(df, expected):
    """Assert that column names and types match, then compare rows with ``assert_same_rows``."""
    actual = df.toArrow()
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_near_rank(value, values, quantile):
    """Assert that the rank of ``value`` is within 0.5% of the value count, plus one, of the quantile's rank."""
    ranks = [
        rank
        for rank, candidate in enumerate(sorted(values), start=1)
        if candidate == value
    ]
    assert any(
        abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1 for rank in ranks
    )


def _listed(rows):
    return rows if isinstance(rows, list) else collect_rows(rows)


def _values_equal(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    return repr([value for value in normalized if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _normalize_type(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return {field.name: _normalize_type(field.type) for field in arrow_type}
    return str(arrow_type)


@contextmanager
def shuffled(spark):
    """Yield a dict that is populated on exit with the block's shuffle write metrics, ``bytes`` and ``rows``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = {}
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().nextJobId()),
    )
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in {n for job in jobs for n in job.stageIds}
    ]
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
