"""Jobs that select, clean and save the sentence pairs for training and testing."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from pairloom.functions import text
from pairloom.functions.text import MISSING_TEXT, QuoteMode
from pairloom.operators import corpus
from pairloom.operators.corpus import MEDICAL_DOMAIN, MIN_CHARS, SIDES
from pairloom.sources.csv_files import write_csv
from pairloom.sources.folders import make_unique_path, store
from pairloom.sources.splits import (
    TEST,
    TRAIN,
    TRAINING_SPLITS,
    SplitDataset,
    filter_splits,
    write_splits,
)
from pairloom.sources.tables import read_table, ensure_key_column

log = logging.getLogger(__name__)

RAW_COLUMNS = ("domain", "en", "ko")


def read_raw_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw multi-domain corpus."""
    return ensure_key_column(
        read_table(spark, data_dir, "tech_corpus", required=RAW_COLUMNS), "pair_id"
    )


def read_domain_pairs(
    spark: SparkSession,
    data_dir: str,
    domain: str = MEDICAL_DOMAIN,
    splits: Sequence[str] = TRAINING_SPLITS,
    quotes: QuoteMode = "keep",
) -> DataFrame:
    """Read the pairs for the given domain and splits, with columns pair_id, split, input and output."""
    domain_df = corpus.filter_domain(
        filter_splits(read_raw_corpus(spark, data_dir), splits), domain
    )
    return corpus.to_pairs(
        domain_df, "en", "ko", keep=["pair_id", "split"], quotes=quotes
    )


def read_radiology_pairs(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str] = ("pair_id",),
    quotes: QuoteMode = "keep",
) -> DataFrame:
    """Read the radiology test set as input/output pairs."""
    test_df = ensure_key_column(
        read_table(spark, data_dir, "test_corpus", required=["kor", "eng"]), "pair_id"
    )
    return corpus.to_pairs(test_df, "eng", "kor", keep, quotes)


def get_processed_dataset(spark: SparkSession, out_dir: str) -> SplitDataset:
    """Return the preprocessing output dataset. Normalised text has no line breaks, so its CSV files are splittable."""
    schema = "split string, pair_id bigint, input string, output string"
    return SplitDataset(spark, f"{out_dir}/processed", schema, "csv", multi_line=False)


def prepare_domain_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    domain: str = MEDICAL_DOMAIN,
    quotes: QuoteMode = "keep",
) -> DataFrame:
    """Extract the train and validation pairs for a domain (medical by default) and write each split as CSV."""
    pairs_df = read_domain_pairs(spark, data_dir, domain, quotes=quotes)
    write_splits(
        pairs_df,
        f"{out_dir or make_unique_path(spark, 'domain-corpus')}/selected",
        "csv",
    )
    return pairs_df


def prepare_test_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quotes: QuoteMode = "keep",
) -> DataFrame:
    """Convert the radiology test set to the training pair schema and write it as CSV."""
    pairs_df = read_radiology_pairs(spark, data_dir, quotes=quotes)
    write_csv(
        pairs_df, f"{out_dir or make_unique_path(spark, 'test-corpus')}/test_pairs.csv"
    )
    return pairs_df


def preprocess_corpora(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    domain: str = MEDICAL_DOMAIN,
    quotes: QuoteMode = "keep",
    missing_text: str | None = MISSING_TEXT,
    na_values: Sequence[str] = (),
    min_chars: int | None = None,
) -> DataFrame:
    """Build the normalised train, validation and test splits from both raw corpora.

    The splits are written as CSV twice: to ``selected`` before normalisation and to ``processed`` after it.
    Text that is missing or matches ``na_values`` is replaced with ``missing_text``. Pairs are only dropped when
    ``min_chars`` is set, which enables cleansing.
    """
    out_dir = out_dir or make_unique_path(spark, "corpora")
    selected_df = save_selected_pairs(spark, data_dir, out_dir, domain, quotes)
    normalized_df = corpus.normalize_pairs(selected_df, missing_text, na_values)
    processed_dataset = get_processed_dataset(spark, out_dir)
    processed_dataset.write(
        normalized_df if min_chars is None else corpus.cleanse(normalized_df, min_chars)
    )
    return processed_dataset.read()


def save_selected_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    domain: str = MEDICAL_DOMAIN,
    quotes: QuoteMode = "keep",
) -> DataFrame:
    """Write the unnormalised pairs for all three splits to ``out_dir/selected`` and return them."""
    test_df = read_radiology_pairs(spark, data_dir, quotes=quotes).withColumn(
        "split", lit(TEST)
    )
    selected_df = read_domain_pairs(spark, data_dir, domain, quotes=quotes).unionByName(
        test_df
    )
    write_splits(selected_df, f"{out_dir}/selected", "csv")
    return selected_df


def cleanse_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Drop medical pairs whose input or output is missing or too short, write the rest and log the row count."""
    observation = Observation()
    path = f"{out_dir or make_unique_path(spark, 'cleansed-corpus')}/cleansed.parquet"
    cleansed_df = store(
        corpus.cleanse(read_domain_pairs(spark, data_dir), min_chars).observe(
            observation, count("*")
        ),
        path,
    )
    log.info("%d pairs are left after cleansing.", *observation.get.values())
    return cleansed_df


def filter_max_length(
    spark: SparkSession, data_dir: str, max_chars: int = 200
) -> DataFrame:
    """Drop medical pairs whose input or output exceeds ``max_chars`` characters."""
    return corpus.filter_max_length(read_domain_pairs(spark, data_dir), max_chars)


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quote modes on every pair: strip leading and trailing straight double quotes, or strip all of them."""
    variants = product(("ends", "all"), SIDES)
    stripped_cols = (
        text.strip_quotes(col(col_name), mode).alias(f"{col_name}_{mode}")
        for mode, col_name in variants
    )
    return corpus.to_pairs(read_raw_corpus(spark, data_dir), "en", "ko").select(
        "pair_id", *stripped_cols
    )


def split_train_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validation_fraction: float = 1 / 9,
    seed: int = 42,
) -> DataFrame:
    """Re-split all medical pairs into train and validation sets with no source text leakage between them."""
    pairs_df = corpus.to_pairs(
        corpus.filter_domain(read_raw_corpus(spark, data_dir)), "en", "ko"
    )
    splits_df = corpus.assign_splits(pairs_df, validation_fraction, seed).select(
        "pair_id", "split", *SIDES
    )
    return write_splits(
        splits_df, f"{out_dir or make_unique_path(spark, 'divided-corpus')}/splits"
    ).read()


def union_corpora(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the medical train pairs with the radiology pairs, tag each row with its origin and write as CSV."""
    tech_df = read_domain_pairs(spark, data_dir, splits=[TRAIN]).drop("split")
    combined_df = corpus.stack(
        {"tech": tech_df, "radiology": read_radiology_pairs(spark, data_dir)}
    )
    write_csv(
        combined_df,
        f"{out_dir or make_unique_path(spark, 'combined-corpus')}/combined.csv",
    )
    return combined_df


def preparation_funnel(
    spark: SparkSession, data_dir: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Count the pairs remaining per publication after the domain filter and each cleansing rule."""
    pairs_df = corpus.rename_pair(
        filter_splits(read_raw_corpus(spark, data_dir)), "en", "ko"
    )
    return corpus.compute_filter_funnel(pairs_df, by="source_id", min_chars=min_chars)
