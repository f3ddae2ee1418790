"""Schemas, readers and column validation for the jobs' input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from pairloom.sources.csv_lines import CSV_SUFFIXES, UTF_8
from pairloom.sources.csv_tables import CsvTable
from pairloom.sources.folders import exists, is_file, make_unique_path, store

# Explicit schemas for streaming reads and CSV inputs.
SCHEMAS = {
    "tech_corpus": (
        "pair_id bigint, source_id bigint, split string, domain string, subdomain string, en string, ko string"
    ),
    "test_corpus": "pair_id bigint, kor string, eng string, section string",
    "clinical_notes": "note_id bigint, patient_id bigint, category string, charted_at timestamp, text string",
    "generations": (
        "generation_id bigint, note_id bigint, system string, prompt_len int, token_ids array<bigint>, "
        "started_at timestamp, finished_at timestamp"
    ),
    "system_outputs": (
        "output_id bigint, pair_id bigint, system string, input string, output string, translated string, "
        "finished_at timestamp"
    ),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

Table = TypeVar("Table", DataFrame, CsvTable)


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    table: Table, columns: Iterable[str], name: str = "The table"
) -> Table:
    """Return the table unchanged, or fail fast if any of the columns is missing."""
    missing = [column for column in columns if column not in table.columns]
    if missing:
        raise MissingColumnError(
            f"{name} lacks {', '.join(missing)}; it has {', '.join(table.columns) or 'nothing'}."
        )
    return table


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in ``column_types``, typically after reading from CSV."""
    return df.withColumns(
        {
            name: col(f"`{name}`").cast(column_types[name])
            for name in df.columns
            if name in column_types
        }
    )


def ensure_key_column(df: DataFrame, key: str) -> DataFrame:
    """Add a surrogate key if the ``key`` column is missing, materializing the result so the IDs stay stable."""
    if key in df.columns:
        return df
    return store(
        df.withColumn(key, monotonically_increasing_id()),
        make_unique_path(df.sparkSession, "numbered"),
    )


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(CSV_SUFFIXES)


def open_single_csv(
    spark: SparkSession, path: str, required: Iterable[str] = (), encoding: str = UTF_8
) -> CsvTable:
    """Open a single CSV file, reading only its header. Directories are rejected as their record order is undefined."""
    if path.endswith(".parquet") or not is_file(spark, path):
        raise FileNotFoundError(f"{path} is not a single CSV file.")
    return require_columns(CsvTable(spark, path, encoding), required, path)


def read_path(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    work_dir: str | None = None,
    quarantine: str | None = None,
    encoding: str = UTF_8,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or directory: CSV with a header for ``.csv``, ``.csv.gz`` or ``.csv.bz2`` paths, otherwise Parquet.

    A CSV with the ``required`` columns is parsed eagerly, in parallel, and staged under ``work_dir`` or the shared
    directory. Records that do not match the header, ``encoding`` or ``column_types`` raise an error, unless a
    ``quarantine`` directory is given to write them to.
    """
    if not is_csv(path):
        return require_columns(spark.read.parquet(path), required, path)
    csv_table = require_columns(
        CsvTable(spark, path, encoding, column_types or {}), required, path
    )
    return csv_table.read(work_dir, keep_empty=True, quarantine=quarantine)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``NAME.parquet``, or of ``NAME.csv`` (plain, compressed or directory) if only that exists."""
    candidates = [
        f"{data_dir}/{name}{suffix}" for suffix in (".parquet", *CSV_SUFFIXES)
    ]
    return next((path for path in candidates if exists(spark, path)), candidates[0])


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Iterable[str] = (),
    work_dir: str | None = None,
    quarantine: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read an input table from ``data_dir`` with ``read_path``, casting CSV columns to their declared types."""
    column_types = (
        dict(field.split() for field in SCHEMAS[name].split(", "))
        if name in SCHEMAS
        else None
    )
    return read_path(
        spark,
        resolve_table_path(spark, data_dir, name),
        required,
        work_dir,
        quarantine,
        encoding,
        column_types,
    )
