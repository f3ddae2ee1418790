"""Read and write UTF-8 CSV with a header and RFC 4180 quoting, preserving text exactly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pairloom.sources.folders import WRITE_OPTIONS

# By default Spark escapes quotes with a backslash, trims whitespace on write and truncates timestamps to milliseconds.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def write_options(n_columns: int) -> dict[str, object]:
    """Return the writer options for this dialect.

    Single-column output is always quoted; otherwise a null would become a blank line, which readers skip.
    """
    return {**_DIALECT, **WRITE_OPTIONS, "quoteAll": n_columns == 1}


def read_options(
    multi_line: bool = True, keep_empty: bool = False
) -> dict[str, object]:
    """Return the reader options for this dialect.

    Files read with ``multi_line`` are not splittable, so disable it for text without line breaks.
    Empty fields are read as null; with ``keep_empty``, quoted ones are read as empty strings, matching ``write_csv``.
    A header mismatch between files raises an error instead of silently swapping columns.
    """
    options = {
        **_DIALECT,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    if keep_empty:
        options["nullValue"] = uuid.uuid4().hex
    return options


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting any existing output."""
    df.write.mode("overwrite").options(**write_options(len(df.columns))).csv(path)


def read_csv(
    spark: SparkSession, path: str, multi_line: bool = True, keep_empty: bool = False
) -> DataFrame:
    """Read ``write_csv`` output as string columns, one task per file. For other files, use ``CsvTable``."""
    return spark.read.options(**read_options(multi_line, keep_empty)).csv(path)
