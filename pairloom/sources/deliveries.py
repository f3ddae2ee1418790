"""Ingest and validate raw CSV files, each of which has its own header and may contain malformed records.

The input is either files on disk, of any size, or a table with one small file per row: ``file_id``, ``split`` and the
file's text in ``content``. Both forms produce the same records.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    posexplode_outer,
    size,
    transform,
    when,
)

from pairloom.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    parse_csv_field,
)
from pairloom.operators.layout import repartition_if_small
from pairloom.operators.skew import join_word_list
from pairloom.sources.csv_lines import (
    CSV_SUFFIXES,
    RAGGED,
    UNDECODABLE,
    UTF_8,
    CsvFiles,
)
from pairloom.sources.folders import (
    WRITE_OPTIONS,
    list_dir,
    exists,
    is_file,
    make_unique_path,
    scratch_folder,
    store,
)
from pairloom.sources.splits import filter_splits
from pairloom.sources.tables import read_table

log = logging.getLogger(__name__)

# File-level rejection reasons.
EMPTY, MISSING_COLUMN = "empty", "missing_column"
_INCOMPLETE = "incomplete"

RawInput = DataFrame | CsvFiles


def read_raw_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    splits: Sequence[str] | None = None,
    encoding: str = UTF_8,
) -> RawInput:
    """Return the given splits (default: all) of ``NAME/SPLIT/*.csv`` in ``data_dir``, falling back to table ``NAME``.

    Files are decoded with ``encoding`` and may be compressed as ``.csv.gz`` or ``.csv.bz2``.
    """
    input_dir = f"{data_dir}/{name}"
    if not exists(spark, input_dir):
        files_df = read_table(
            spark, data_dir, name, required=["file_id", "split", "content"]
        )
        return filter_splits(files_df, splits) if splits else files_df
    entries = [
        entry for entry in list_dir(spark, input_dir) if not splits or entry in splits
    ]
    split_paths = {
        entry: entry for entry in entries if not is_file(spark, f"{input_dir}/{entry}")
    }
    return CsvFiles(
        spark, input_dir, split_paths, f"*{{{','.join(CSV_SUFFIXES)}}}", encoding
    )


def parse_records(
    files: RawInput, columns: Sequence[str], work_dir: str | None = None
) -> DataFrame:
    """Parse the input into one row per record, resolving ``columns`` against each file's header.

    ``record_no`` starts at 1 after the header. ``reason`` is null for valid records; rejected records keep their raw
    text in ``rejected_text`` instead of parsed values. A rejected file also gets a row for its header, as record 0.

    An unclosed quote affects only its own record (see ``csv_text``). Files on disk are split into records and staged
    under ``work_dir`` (default: the shared directory). The returned DataFrame reads from those staged files.
    """
    record_error = when(~is_valid_utf8("record"), UNDECODABLE).when(
        size("fields") != col("width"), RAGGED
    )
    validated_df = (
        _extract_raw_records(files, columns, work_dir)
        .where("record_no > 0 OR fault IS NOT NULL")
        .withColumn("fields", split_csv_fields("record"))
        .withColumn("reason", coalesce("fault", record_error))
    )
    is_valid = isnull("reason")
    raw_df = validated_df.select(
        "file_id",
        "split",
        coalesce("record_no", lit(0)).cast("long").alias("record_no"),
        "reason",
        when(~is_valid, make_valid_utf8("record")).alias("rejected_text"),
        *(
            when(is_valid, get("fields", get("places", i))).alias(name)
            for i, name in enumerate(columns)
        ),
    )
    return raw_df.withColumns({name: parse_csv_field(col(name)) for name in columns})


def ingest(files: RawInput, columns: Sequence[str], out_dir: str) -> DataFrame:
    """Parse the input once, quarantine rejected records, log the counts, and return the valid records.

    Records are written to ``out_dir``, partitioned into ``status=accepted`` and ``status=rejected`` (with reasons).
    """
    reason = col("reason")
    metrics = Observation()
    with scratch_folder(
        files.spark if isinstance(files, CsvFiles) else files.sparkSession,
        "csv-records",
    ) as temp_dir:
        records_df = parse_records(files, columns, temp_dir)
        (
            records_df.observe(
                metrics,
                count_if(reason.isNull()).alias("accepted"),
                *(
                    count_if(reason == error).alias(error)
                    for error in (RAGGED, UNDECODABLE)
                ),
                count_if(col("record_no") == 0).alias("files"),
            )
            .withColumn(
                "status", when(reason.isNull(), "accepted").otherwise("rejected")
            )
            .write.options(**WRITE_OPTIONS)
            .parquet(out_dir, mode="overwrite", partitionBy="status")
        )
    log.log(
        (
            logging.WARNING
            if metrics.get["ragged"] or metrics.get["files"]
            else logging.INFO
        ),
        "Accepted %(accepted)d records; rejected %(files)d files and %(ragged)d ragged records. See %(folder)s.",
        {**metrics.get, "folder": out_dir},
    )
    if metrics.get[UNDECODABLE]:
        log.warning(
            "Rejected %d records as undecodable. Are their files in another encoding?",
            metrics.get[UNDECODABLE],
        )
    stored_df = records_df.sparkSession.read.schema(
        records_df.withColumn("status", reason).schema
    ).parquet(out_dir)
    return stored_df.where("status = 'accepted'").select(
        "file_id", "split", "record_no", *columns
    )


def validate_files(files: RawInput, columns: Sequence[str]) -> DataFrame:
    """Return one row per file with its status, missing columns, and counts of total and invalid records.

    The status is the first match among empty, missing_column, undecodable, ragged and ok.
    """

    def get_record_error(fields: Column) -> Column:
        is_incomplete = F.exists(
            "places", lambda index: get(fields, index).isin("", '""')
        )
        return when(size(fields) != col("width"), RAGGED).when(
            isnull("fault") & is_incomplete, _INCOMPLETE
        )

    def count_errors(error: str) -> Column:
        return size(F.filter("record_faults", lambda x: x == error))

    if isinstance(files, CsvFiles):
        is_data_row = col("record_no") > 0
        records_df = _extract_raw_records(files, columns).withColumn(
            "fields", split_csv_fields(when(is_data_row, col("record")))
        )
        error_counts = (
            count_if(col("found") == error).alias(f"n_{error}")
            for error in (RAGGED, _INCOMPLETE)
        )
        by_file = records_df.withColumn(
            "found", get_record_error(col("fields"))
        ).groupBy("file_id", "fault", "missing_columns")
        has_invalid_utf8 = bool_or(is_data_row & ~is_valid_utf8("record")).alias(
            "is_garbled"
        )
        counts_df = by_file.agg(
            count_if(is_data_row).alias("n_records"), has_invalid_utf8, *error_counts
        )
        counts_df = counts_df.withColumn(
            "fault", coalesce("fault", when(col("is_garbled"), UNDECODABLE))
        )
    else:
        data_rows = transform(
            F.slice("records", 2, size("records")),
            lambda record: split_csv_fields(record),
        )
        error_counts = {
            f"n_{error}": count_errors(error) for error in (RAGGED, _INCOMPLETE)
        }
        validated_df = _with_records(files, columns).withColumn(
            "record_faults", transform(data_rows, get_record_error)
        )
        counts_df = validated_df.withColumns(
            {"n_records": size("record_faults"), **error_counts}
        )
    return counts_df.select(
        "file_id",
        coalesce("fault", when(col("n_ragged") > 0, RAGGED), lit("ok")).alias("status"),
        "missing_columns",
        *(col(name).cast("long") for name in ("n_records", "n_ragged", "n_incomplete")),
    )


def _extract_raw_records(
    files: RawInput, columns: Sequence[str], work_dir: str | None = None
) -> DataFrame:
    """Return each raw ``record`` with its number and header metadata. An empty file yields one null record."""
    if not isinstance(files, CsvFiles):
        exploded_df = _with_records(files, columns).select(
            "*", posexplode_outer("records").alias("record_no", "record")
        )
        return exploded_df.drop("content", "records")
    work_dir = make_unique_path(files.spark, "csv-records", work_dir)
    records_df = files.records(work_dir)
    first_records_df = (
        files.listing()
        .drop("path")
        .join(records_df.where("record_no = 0"), "file_id", "left")
    )
    headers_df = store(
        _with_header(first_records_df, col("record"), columns), f"{work_dir}/headers"
    )
    data_rows_df = join_word_list(
        records_df.where("record_no > 0"),
        headers_df.drop("record_no", "record"),
        "file_id",
    )
    return data_rows_df.unionByName(headers_df)


def _with_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    records_df = repartition_if_small(files_df).withColumn(
        "records", split_csv_records(col("content"))
    )
    return _with_header(records_df, get("records", 0), columns)


def _with_header(
    files_df: DataFrame, first_record: Column, columns: Sequence[str]
) -> DataFrame:
    """Add each file's column count, the indices of the required columns, and any file-level rejection reason."""
    required_columns = array(*map(lit, columns))
    header = transform(
        split_csv_fields(first_record), lambda field: parse_csv_field(field)
    )
    file_error = when(first_record.isNull(), EMPTY).when(
        size("missing_columns") > 0, MISSING_COLUMN
    )
    return (
        files_df.withColumn("header", coalesce(header, array()))
        .withColumns(
            {
                "width": size("header"),
                "places": array(
                    *(
                        array_position("header", name).cast("int") - 1
                        for name in columns
                    )
                ),
                "missing_columns": array_except(required_columns, "header"),
            }
        )
        .withColumn("fault", file_error)
    )
