"""Convert raw corpora to clean sentence pairs, with the source text in ``input`` and its translation in ``output``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from pairloom.functions.text import (
    MISSING_TEXT,
    QuoteMode,
    cast_to_text,
    normalize_text,
    strip_quotes,
)
from pairloom.operators.layout import with_columns_once
from pairloom.sources.splits import TRAIN, VALIDATION
from pairloom.sources.tables import require_columns

SIDES = ("input", "output")

# The medical domain label, and the length that both the source and target of a valid pair must exceed.
MEDICAL_DOMAIN = "의학"
MIN_CHARS = 10


def in_domain(term: str = MEDICAL_DOMAIN) -> Column:
    """Check whether ``domain`` contains ``term``, so compound labels such as 기초의학 also match."""
    return col("domain").contains(term)


def filter_domain(corpus_df: DataFrame, term: str = MEDICAL_DOMAIN) -> DataFrame:
    """Keep rows whose ``domain`` contains ``term``. Rows with a null domain are dropped."""
    return require_columns(corpus_df, ["domain"]).where(in_domain(term))


def project_pair(
    corpus_df: DataFrame,
    source_col: str,
    target_col: str,
    keep: Sequence[str] = ("pair_id",),
) -> DataFrame:
    """Select the ``keep`` columns and the source and target language columns."""
    return require_columns(corpus_df, [*keep, source_col, target_col]).select(
        *keep, source_col, target_col
    )


def rename_pair(corpus_df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Rename the language columns to ``input`` and ``output``. Columns are resolved by name, never by position."""
    return require_columns(corpus_df, [source_col, target_col]).withColumnsRenamed(
        {source_col: "input", target_col: "output"}
    )


def to_pairs(
    corpus_df: DataFrame,
    source_col: str,
    target_col: str,
    keep: Sequence[str] = ("pair_id",),
    quotes: QuoteMode = "keep",
) -> DataFrame:
    """Convert a corpus to sentence pairs, optionally stripping straight double quotes."""
    pairs_df = rename_pair(
        project_pair(corpus_df, source_col, target_col, keep), source_col, target_col
    )
    return pairs_df.withColumns(
        {side: strip_quotes(col(side), quotes) for side in SIDES}
    )


def fill_missing(
    pairs_df: DataFrame,
    missing_text: str | None = MISSING_TEXT,
    na_values: Sequence[str] = (),
) -> DataFrame:
    """Replace source and target values that are null, empty or in ``na_values`` (e.g. 'NA') with ``missing_text``."""
    return pairs_df.withColumns(
        {side: cast_to_text(col(side), missing_text, na_values) for side in SIDES}
    )


def normalize_pairs(
    pairs_df: DataFrame,
    missing_text: str | None = MISSING_TEXT,
    na_values: Sequence[str] = (),
) -> DataFrame:
    """Fill missing source and target values, then normalize both columns."""
    return fill_missing(pairs_df, missing_text, na_values).withColumns(
        {side: normalize_text(side) for side in SIDES}
    )


def drop_missing(pairs_df: DataFrame) -> DataFrame:
    """Drop pairs with a null source or target."""
    return pairs_df.dropna(subset=list(SIDES))


def filter_min_length(pairs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep pairs whose source and target are both longer than ``min_chars`` code points."""
    return pairs_df.where(
        (length("input") > min_chars) & (length("output") > min_chars)
    )


def filter_max_length(pairs_df: DataFrame, max_chars: int) -> DataFrame:
    """Keep pairs whose source and target are both non-null and at most ``max_chars`` code points long."""
    return pairs_df.where(
        (length("input") <= max_chars) & (length("output") <= max_chars)
    )


def cleanse(pairs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop pairs whose source or target is null or too short."""
    return filter_min_length(drop_missing(pairs_df), min_chars)


def normalize_and_cleanse(pairs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Normalize pairs and drop short ones. Normalization never lengthens text, so they are also filtered up front."""
    normalized_df = with_columns_once(
        cleanse(pairs_df, min_chars), {side: normalize_text(side) for side in SIDES}
    )
    return filter_min_length(normalized_df, min_chars)


def assign_splits(
    pairs_df: DataFrame, validation_fraction: float, seed: int
) -> DataFrame:
    """Assign ``split`` by hashing the source text, so identical sources never leak across train and validation."""
    if not 0 <= validation_fraction <= 1:
        raise ValueError("The validation fraction must lie between 0 and 1.")
    num_buckets = 1 << 40
    bucket = pmod(xxhash64(lit(seed).cast("long"), "input"), num_buckets)
    return pairs_df.withColumn(
        "split",
        when(bucket < int(validation_fraction * num_buckets), VALIDATION).otherwise(
            TRAIN
        ),
    )


def stack(corpora: Mapping[str, DataFrame], label: str = "origin") -> DataFrame:
    """Union the corpora by column name, recording each row's corpus name in the ``label`` column."""
    labeled_dfs = (
        corpus_df.select(lit(name).alias(label), "*")
        for name, corpus_df in corpora.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def get_nth_pair_per_split(
    pairs_df: DataFrame, splits: Sequence[str], index: int
) -> DataFrame:
    """Return each split's pair at zero-based ``index``, ordered by ``pair_id``. Each task keeps only its top rows."""
    nth_pair_dfs = (
        pairs_df.where(col("split") == name).orderBy("pair_id").offset(index).limit(1)
        for name in splits
    )
    return reduce(DataFrame.unionByName, nth_pair_dfs)


def compute_filter_funnel(
    pairs_df: DataFrame, by: str, term: str = MEDICAL_DOMAIN, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Compute per-group pair counts after each filter and the exact lower median length of the retained sources.

    The median is computed from a length histogram, so even the largest group contributes one row per distinct length.
    """
    is_complete = in_domain(term) & isnotnull("input") & isnotnull("output")
    lengths_df = pairs_df.select(
        by,
        in_domain(term).alias("is_medical"),
        *(
            when(is_complete, length(normalize_text(side))).alias(f"{side}_chars")
            for side in SIDES
        ),
    )
    valid_input_chars = when(
        least("input_chars", "output_chars") > min_chars, col("input_chars")
    )
    histogram_df = lengths_df.groupBy(by, valid_input_chars.alias("chars")).agg(
        count("*").alias("n_raw"),
        count_if("is_medical").alias("n_medical"),
        count("input_chars").alias("n_complete"),
        count(valid_input_chars).alias("n_kept"),
    )
    group_window = Window.partitionBy(by)
    at_or_above_median = 2 * F.sum("n_kept").over(
        group_window.orderBy("chars")
    ) >= F.sum("n_kept").over(group_window)
    return (
        histogram_df.withColumn("upper_chars", when(at_or_above_median, col("chars")))
        .groupBy(by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_raw", "n_medical", "n_complete", "n_kept")
            ),
            F.min("upper_chars").alias("median_input_chars"),
        )
    )
