"""Jobs that ingest corpora from CSV files and export tables as CSV.

Ingestion jobs write the parsed records to ``out_dir/records``, including rejected records and their rejection reasons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pairloom.functions.text import MISSING_TEXT
from pairloom.operators import corpus
from pairloom.operators.corpus import MEDICAL_DOMAIN, SIDES
from pairloom.plans.preparation import RAW_COLUMNS, read_domain_pairs
from pairloom.sources.csv_files import read_csv, write_csv
from pairloom.sources.csv_lines import RAGGED, UNDECODABLE, UTF_8, CsvFiles
from pairloom.sources.deliveries import validate_files, ingest, read_raw_input
from pairloom.sources.folders import make_unique_path, store
from pairloom.sources.splits import (
    TRAINING_SPLITS,
    VALIDATION,
    SplitDataset,
    write_splits,
)
from pairloom.sources.tables import read_table, cast_columns


def validate_corpus_files(
    spark: SparkSession, data_dir: str, encoding: str = UTF_8
) -> DataFrame:
    """Check each raw corpus file for missing columns, encoding errors, ragged records and empty values."""
    return validate_files(
        read_raw_input(spark, data_dir, "corpus_files", encoding=encoding), RAW_COLUMNS
    )


def prepare_domain_corpus_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    domain: str = MEDICAL_DOMAIN,
    encoding: str = UTF_8,
) -> DataFrame:
    """Extract the pairs in ``domain`` (medical by default) from the raw corpus files and write each split as CSV."""
    out_dir = out_dir or make_unique_path(spark, "delivered-corpus")
    pairs = _read_delivered_pairs(
        read_raw_input(spark, data_dir, "corpus_files", encoding=encoding),
        domain,
        out_dir,
    )
    write_splits(pairs, f"{out_dir}/selected", "csv")
    return pairs


def ingest_large_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: Mapping[str, str] | None = None,
    domain: str = MEDICAL_DOMAIN,
    encoding: str = UTF_8,
) -> DataFrame:
    """Ingest a corpus with one CSV file of any size per split, and write the pairs in ``domain`` as CSV.

    ``files`` maps splits to files in ``data_dir`` and defaults to ``train.csv`` and ``validation.csv``. Each file is
    read in parallel. Returns the selected, ragged and undecodable records with their positions.
    ``out_dir/files.parquet`` maps the ``file_id`` of each quarantined record to its source file.
    """
    out_dir = out_dir or make_unique_path(spark, "large-corpus")
    files = files or {s: f"{s}.csv" for s in TRAINING_SPLITS}
    input_files = CsvFiles(spark, data_dir, files, encoding=encoding)
    store(input_files.listing(), f"{out_dir}/files.parquet")
    records = ingest(input_files, RAW_COLUMNS, f"{out_dir}/records")
    pairs = corpus.to_pairs(
        corpus.filter_domain(records, domain), "en", "ko", keep=["split", "record_no"]
    )
    write_splits(pairs, f"{out_dir}/selected", "csv")
    reasons = spark.read.schema("split string, record_no long, reason string").parquet(
        f"{out_dir}/records"
    )
    malformed = reasons.where(col("reason").isin(RAGGED, UNDECODABLE))
    rejected = malformed.select("split", "record_no", col("reason").alias("status"))
    return rejected.unionByName(
        pairs.withColumn("status", lit("kept")), allowMissingColumns=True
    )


def normalize_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    missing_text: str | None = MISSING_TEXT,
    na_values: Sequence[str] = (),
    encoding: str = UTF_8,
) -> DataFrame:
    """Normalise the source and target text in the raw pair files and write each split as CSV."""
    out_dir = out_dir or make_unique_path(spark, "delivered-pairs")
    records = ingest(
        read_raw_input(spark, data_dir, "pair_files", encoding=encoding),
        SIDES,
        f"{out_dir}/records",
    )
    processed = corpus.normalize_pairs(
        records.drop("record_no"), missing_text, na_values
    )
    write_splits(processed, f"{out_dir}/processed", "csv")
    return processed


def publish_corpus_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Convert the raw corpus files to a Parquet dataset partitioned by split, with a unique id for each pair.

    Ids are stable because they are generated once at write time and then read back from the dataset.
    """
    out_dir = out_dir or make_unique_path(spark, "published-corpus")
    files = read_raw_input(spark, data_dir, "corpus_files", encoding=encoding)
    records = ingest(files, RAW_COLUMNS, f"{out_dir}/records")
    pair_id = monotonically_increasing_id().alias("pair_id")
    records_with_ids = records.select(
        "file_id", "record_no", pair_id, "split", *RAW_COLUMNS
    )
    return write_splits(records_with_ids, f"{out_dir}/dataset").read()


def replace_validation_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    domain: str = MEDICAL_DOMAIN,
    encoding: str = UTF_8,
) -> DataFrame:
    """Overwrite the pair dataset's validation split from new input files, leaving the train split unchanged.

    If ``out_dir`` has no complete dataset yet, it is first initialised from the multi-domain corpus.
    """
    out_dir = out_dir or make_unique_path(spark, "pair-store")
    dataset = SplitDataset(
        spark, f"{out_dir}/pairs", "split string, input string, output string"
    )
    if not dataset.is_complete():
        dataset.write(
            corpus.fill_missing(read_domain_pairs(spark, data_dir, domain), None).drop(
                "pair_id"
            )
        )
    files = read_raw_input(spark, data_dir, "corpus_files", [VALIDATION], encoding)
    dataset.replace_split(
        VALIDATION, _read_delivered_pairs(files, domain, out_dir).drop("file_id")
    )
    return dataset.read()


def export_notes_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the clinical notes as CSV input for translation, and return the rows read back from the export."""
    path = f"{out_dir or make_unique_path(spark, 'exported-notes')}/clinical_notes.csv"
    notes = read_table(spark, data_dir, "clinical_notes", required=["text"])
    write_csv(notes, path)
    return cast_columns(
        read_csv(spark, path).select(*notes.columns), dict(notes.dtypes)
    )


def _read_delivered_pairs(files: DataFrame, domain: str, out_dir: str) -> DataFrame:
    records = ingest(files, RAW_COLUMNS, f"{out_dir}/records")
    return corpus.to_pairs(
        corpus.filter_domain(records, domain), "en", "ko", keep=["file_id", "split"]
    )
