"""Read and write a table as a single CSV file of any size, in parallel.

Spark's built-in reader processes a file with quoted line breaks in one task, and its writer produces one file per task.
"""

from __future__ import annotations

import csv
import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    make_valid_utf8,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from pairloom.functions.csv_text import (
    split_csv_fields,
    parse_csv_field,
    parse_typed_value,
)
from pairloom.operators.skew import join_word_list
from pairloom.sources.csv_files import write_options
from pairloom.sources.csv_lines import (
    RAGGED,
    UNDECODABLE,
    UTF_8,
    as_utf8,
    split_records,
    select_lines,
)
from pairloom.sources.folders import (
    draft_folder,
    make_unique_path,
    scratch_folder,
    store,
)
from pairloom.sources.joined_files import concat_files, list_part_files

log = logging.getLogger(__name__)

# Maximum number of leading lines to read when parsing the header.
HEADER_LINES = 32
# Rejection reason for a value that does not match its declared type. The column name is appended.
TYPE_MISMATCH = "mistyped"
_HEADER_MISMATCH = "other_header"


class MalformedCsvError(ValueError):
    """Raised when a CSV table has a record that cannot be parsed, or files with mismatched headers."""


@dataclass(frozen=True)
class CsvTable:
    """A CSV file with a header, or a directory of CSV files with identical headers. Files may be compressed.

    Columns are read as strings, preserving values like 'NA' and '007', unless ``types`` assigns them an SQL type.
    Directories named ``NAME=VALUE`` add a partition column.
    """

    spark: SparkSession
    path: str
    encoding: str = UTF_8
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names, read from the first lines only. Empty and duplicate names are suffixed with their index."""
        name_counts = Counter(name.lower() for name in self._header)
        names = [
            (name or "_c", not name or name_counts[name.lower()] > 1)
            for name in self._header
        ]
        data_cols = [
            f"{name}{index}" if needs_suffix else name
            for index, (name, needs_suffix) in enumerate(names)
        ]
        return [*data_cols, *self._folder_columns]

    def read(
        self,
        folder: str | None = None,
        keep_empty: bool = False,
        position: str | None = None,
        quarantine: str | None = None,
    ) -> DataFrame:
        """Parse the files once into Parquet under ``folder`` (default: the shared directory), and read the rows back.

        Empty fields are read as null; with ``keep_empty``, quoted ones in string columns are read as empty strings.
        ``position`` names an extra column holding each record's 1-based number within its file.

        A record is malformed if its bytes are invalid in the encoding, its field count differs from the header's, or
        a value does not match its column's type. This raises ``MalformedCsvError`` before any row is returned. If a
        ``quarantine`` directory is given, such records are instead appended to it with their file path, record number
        and rejection reason, and excluded from the result.
        """
        if not self._header:
            raise MalformedCsvError(f"{self.path} has no header.")
        observation = Observation()
        is_malformed = isnotnull("reason")
        metrics = count_if(is_malformed).alias("faulty"), count_if(
            is_malformed & expr("record_no = 0")
        ).alias("headers")
        with scratch_folder(self.spark, "csv-records") as temp_dir:
            parsed = self._parsed(temp_dir, keep_empty).observe(observation, *metrics)
            stored = store(parsed, make_unique_path(self.spark, "csv-table", folder))
        if observation.get["headers"]:
            mismatch = self._with_paths(
                stored.where(is_malformed).where("record_no = 0")
            ).first()
            raise MalformedCsvError(
                f"The header of {mismatch.path} differs from {','.join(self._header)}."
            )
        if observation.get["faulty"]:
            self._reject(
                self._with_paths(stored.where(is_malformed)),
                observation.get["faulty"],
                quarantine,
            )
        valid_df = (
            stored.where("record_no > 0")
            .where(~is_malformed)
            .drop("file_id", "reason", "text")
        )
        return (
            valid_df.toDF(*self.columns, position)
            if position
            else valid_df.drop("record_no").toDF(*self.columns)
        )

    @cached_property
    def _text(self) -> DataFrame:
        return self.spark.read.text(self.path, lineSep="\n")

    @cached_property
    def _header(self) -> list[str]:
        utf8_line = as_utf8(col("value"), self.encoding).cast("binary")
        first_lines = (
            self._text.where("_metadata.file_block_start = 0")
            .select(utf8_line)
            .head(HEADER_LINES)
        )
        try:
            return next(
                filter(
                    None,
                    csv.reader(
                        (f"{line.decode()}\n" for [line] in first_lines), strict=True
                    ),
                ),
                [],
            )
        except UnicodeDecodeError as error:
            raise MalformedCsvError(
                f"The header of {self.path} is not valid {self.encoding}."
            ) from error
        except csv.Error as error:
            raise MalformedCsvError(
                f"The header of {self.path} cannot be read: {error}"
            ) from error

    @property
    def _folder_columns(self) -> list[str]:
        return [name for name in self._text.columns[1:] if name not in self._header]

    def _parsed(self, temp_dir: str, keep_empty: bool) -> DataFrame:
        """Parse records into columns, named by position to avoid collisions.

        Malformed records also have their rejection ``reason`` and raw ``text`` set.
        """
        partition_cols = {
            f"folder_{index}": self._text[f"`{name}`"]
            for index, name in enumerate(self._folder_columns)
        }
        extra_cols = (value.alias(name) for name, value in partition_cols.items())
        records = split_records(
            select_lines(self._text, xxhash64("_metadata.file_path"), *extra_cols),
            temp_dir,
            self.encoding,
        )
        fields = [
            parse_csv_field(get("fields", index), keep_empty)
            for index in range(len(self._header))
        ]
        values = [*fields, *map(col, partition_cols)]
        header_names = transform(
            "fields", lambda name: coalesce(parse_csv_field(name), lit(""))
        )
        reason = (
            when(
                col("record_no") == 0,
                when(header_names != lit(self._header), _HEADER_MISMATCH),
            )
            .when(~is_valid_utf8("record"), UNDECODABLE)
            .when(size("fields") != len(fields), RAGGED)
        )
        for index, name in enumerate(self.columns):
            if name in self.types:
                raw_value = values[index].cast("string")
                values[index] = parse_typed_value(raw_value, self.types[name])
                if self.types[name] != "string":
                    reason = reason.when(
                        (trim(raw_value) != "") & values[index].isNull(),
                        f"{TYPE_MISMATCH} {name}",
                    )
        return (
            records.withColumn("fields", split_csv_fields("record"))
            .withColumn("reason", reason)
            .select(
                *(
                    "file_id",
                    "reason",
                    when(isnotnull("reason"), make_valid_utf8("record")).alias("text"),
                ),
                *(value.alias(f"value_{index}") for index, value in enumerate(values)),
                "record_no",
            )
        )

    def _with_paths(self, malformed_df: DataFrame) -> DataFrame:
        """Add the source file path to each malformed record.

        The join key can be skewed: every record in a file may be malformed, e.g. if it uses a different encoding.
        """
        files = self.spark.read.format("binaryFile").load(self.path)
        paths = files.select(xxhash64("_metadata.file_path").alias("file_id"), "path")
        errors = malformed_df.select("file_id", "record_no", "text", "reason")
        return join_word_list(errors, paths, "file_id", "left").select(
            "path", "record_no", "text", "reason"
        )

    def _reject(
        self, malformed_df: DataFrame, n_malformed: int, quarantine: str | None
    ) -> None:
        if quarantine:
            malformed_df.write.parquet(quarantine, mode="append")
            log.warning(
                "Left out %d faulty records of %s. See %s.",
                n_malformed,
                self.path,
                quarantine,
            )
            return
        path, record_no, reason = (
            malformed_df.drop("text").orderBy("path", "record_no").first()
        )
        messages = {
            RAGGED: f"does not have the header's {len(self._header)} fields",
            UNDECODABLE: f"is not valid {self.encoding}",
            **{
                f"{TYPE_MISMATCH} {name}": f"has no {data_type} in {name}"
                for name, data_type in self.types.items()
            },
        }
        raise MalformedCsvError(
            f"Record {record_no} of {path} {messages[reason]} ({n_malformed} in all are faulty)."
        )


def write_csv_file(df: DataFrame, path: str, order: str) -> None:
    """Write a single CSV file with a header, sorted ascending by the ``order`` column, which is not written.

    Range partitions are sorted and written in parallel, then concatenated. The result atomically replaces any existing
    file. ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    spark = df.sparkSession
    options = write_options(len(df.columns) - 1) | {"compression": "none"}
    sorted_df = df.repartitionByRange(order).sortWithinPartitions(order).drop(order)
    with draft_folder(spark, path) as staging_dir:
        sorted_df.limit(0).write.options(**options).csv(staging_dir)
        header_files = list_part_files(spark, staging_dir)
        sorted_df.write.options(**options).csv(staging_dir, mode="append", header=False)
        concat_files(spark, header_files | list_part_files(spark, staging_dir), path)
