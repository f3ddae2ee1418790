"""Individual pipeline steps, each run in isolation on a full table to show its effect on the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pairloom.functions import prompts, text, token_ids
from pairloom.models.vocabulary import Vocabulary, default_vocabulary
from pairloom.operators import corpus, generations, subwords, training_set
from pairloom.operators.corpus import MEDICAL_DOMAIN, MIN_CHARS, SIDES
from pairloom.operators.layout import repartition_if_small
from pairloom.operators.scoring import SCORED_COLUMNS
from pairloom.operators.training_set import SEQUENCE_LENGTH
from pairloom.operators.translation import Translator
from pairloom.plans.evaluation import read_outputs
from pairloom.plans.preparation import (
    RAW_COLUMNS,
    read_radiology_pairs,
    read_raw_corpus,
)
from pairloom.plans.translation import (
    build_glossary_translator,
    read_notes,
    materialize_as_csv,
)
from pairloom.sources import deliveries
from pairloom.sources.csv_lines import UTF_8
from pairloom.sources.folders import make_unique_path, store
from pairloom.sources.splits import filter_splits, write_splits
from pairloom.sources.tables import read_table


def scan_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read valid records from the raw corpus files. Quarantine invalid records and log their count."""
    return _ingest_valid_records(
        spark, data_dir, out_dir, "corpus_files", RAW_COLUMNS, encoding
    )


def scan_csv_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read valid records and their splits from the raw pair files. Log and quarantine invalid records."""
    return _ingest_valid_records(
        spark, data_dir, out_dir, "pair_files", SIDES, encoding
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw radiology test set and validate that both language columns exist."""
    return read_table(spark, data_dir, "test_corpus", required=["kor", "eng"])


def scan_dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and validation splits of the multi-domain corpus."""
    return filter_splits(read_raw_corpus(spark, data_dir))


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the test pairs as CSV and read them back, keeping nulls distinct from empty strings."""
    return materialize_as_csv(
        read_radiology_pairs(spark, data_dir),
        f"{out_dir or make_unique_path(spark, 'saved-pairs')}/pairs.csv",
    )


def sink_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pairs from all domains to one CSV directory per split and read them back."""
    path = f"{out_dir or make_unique_path(spark, 'saved-splits')}/splits"
    return write_splits(_pairs(spark, data_dir, "split"), path, "csv").read()


def filter_domain(
    spark: SparkSession, data_dir: str, domain: str = MEDICAL_DOMAIN
) -> DataFrame:
    """Return the corpus rows from all splits whose domain label contains ``domain``."""
    return corpus.filter_domain(read_raw_corpus(spark, data_dir), domain)


def project_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id and both language columns from the corpus."""
    return corpus.project_pair(read_raw_corpus(spark, data_dir), "en", "ko")


def rename_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the test set's language columns to ``input`` and ``output``."""
    return corpus.rename_pair(scan_parquet(spark, data_dir), "eng", "kor")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pairs with a missing input or output, across all domains."""
    return corpus.drop_missing(_pairs(spark, data_dir))


def filter_min_length(
    spark: SparkSession, data_dir: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the pairs from all domains whose input and output both exceed ``min_chars`` characters."""
    return corpus.filter_min_length(_pairs(spark, data_dir), min_chars)


def count_rows(
    spark: SparkSession, data_dir: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Count the pairs in each split after cleansing."""
    cleansed_df = corpus.cleanse(_pairs(spark, data_dir, "split"), min_chars)
    return cleansed_df.groupBy("split").agg(count("*").alias("n_pairs"))


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in both text columns with a placeholder string."""
    return _transform_pair_columns(spark, data_dir, text.cast_to_text)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace to a single space in both text columns."""
    return _transform_pair_columns(spark, data_dir, text.collapse_whitespace)


def unify_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace curly double quotes with straight quotes in both text columns."""
    return _transform_pair_columns(spark, data_dir, text.unify_quotes)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from both text columns."""
    return _transform_pair_columns(spark, data_dir, text.strip_whitespace)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both text columns, preserving nulls."""
    return _transform_pair_columns(spark, data_dir, text.normalize_text)


def training_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a training prompt to each complete pair, leaving its text unchanged."""
    return training_set.with_prompts(drop_missing(spark, data_dir))


def drop_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training prompts without the ``input`` and ``output`` columns."""
    return training_set.drop_text_columns(training_prompt(spark, data_dir))


def inference_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the translation system prompt for each test pair. The prompt is null if the source is null."""
    return read_radiology_pairs(spark, data_dir).select(
        "pair_id", prompts.build_inference_prompt("input").alias("prompt")
    )


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two-message chat request for each test pair with a non-null source."""
    sources_df = read_radiology_pairs(spark, data_dir).dropna(subset=["input"])
    return sources_df.select(
        "pair_id", prompts.chat_messages("input").alias("messages")
    )


def truncate_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Truncate the token ids of each English text to the sequence length."""
    encoded_df = _encode_source_text(spark, data_dir, vocabulary)
    return encoded_df.select(
        "pair_id", token_ids.truncate_tokens("ids", length).alias("input_ids")
    )


def pad_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Right-pad the token ids of each English text that is shorter than the sequence length."""
    padded_ids = token_ids.pad_tokens(
        "ids", length, (vocabulary or default_vocabulary()).pad_id
    )
    return _encode_source_text(spark, data_dir, vocabulary).select(
        "pair_id", padded_ids.alias("input_ids")
    )


def attention_mask(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Build an attention mask marking the non-padding positions of each English text."""
    encoded_df = _encode_source_text(spark, data_dir, vocabulary)
    return encoded_df.select(
        "pair_id", token_ids.attention_mask("ids", length).alias("attention_mask")
    )


def batch_generate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
) -> DataFrame:
    """Call the model once per note, then save and return the raw output: the echoed prompt and generated token ids."""
    notes_df = read_notes(spark, data_dir).select("note_id", "text").distinct()
    generations_df = (
        (translator or build_glossary_translator(spark, data_dir))
        .generate(notes_df, key="note_id")
        .drop("text")
    )
    return store(
        generations_df,
        f"{out_dir or make_unique_path(spark, 'model-calls')}/calls.parquet",
    )


def drop_prompt_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the echoed prompt tokens from each raw generation."""
    generated_ids = token_ids.drop_prompt_tokens("token_ids", "prompt_len")
    return read_table(spark, data_dir, "generations").select(
        "generation_id", generated_ids.alias("generated_ids")
    )


def cut_at_terminator(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Truncate each generation's new token ids at the end-of-text or end-of-turn token, or at the new token limit."""
    generations_df = read_table(spark, data_dir, "generations")
    return generations.with_answers(
        generations_df, vocabulary or default_vocabulary()
    ).select("generation_id", "new_ids")


def decode_tokens(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Decode each raw generation to a full transcript, including the prompt and skipping special tokens."""
    generations_df = read_table(spark, data_dir, "generations").select(
        "generation_id", "token_ids"
    )
    return subwords.decode_rows(
        generations_df, "token_ids", "transcript", vocabulary or default_vocabulary()
    )


def project_scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each translation and its reference, the only columns the metrics need."""
    return read_outputs(spark, data_dir).select("output_id", *SCORED_COLUMNS)


def _pairs(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return corpus.to_pairs(
        read_raw_corpus(spark, data_dir), "en", "ko", keep=["pair_id", *extra_cols]
    )


def _transform_pair_columns(
    spark: SparkSession, data_dir: str, transform: Callable[[Column], Column]
) -> DataFrame:
    return _pairs(spark, data_dir).withColumns(
        {col_name: transform(col(col_name)) for col_name in SIDES}
    )


def _encode_source_text(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None
) -> DataFrame:
    ids_col = subwords.encode("input", vocabulary or default_vocabulary())
    return repartition_if_small(_pairs(spark, data_dir)).withColumn("ids", ids_col)


def _ingest_valid_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: str,
    columns: tuple[str, ...],
    encoding: str,
) -> DataFrame:
    records_dir = f"{out_dir or make_unique_path(spark, 'scanned-files')}/records"
    return deliveries.ingest(
        deliveries.read_raw_input(spark, data_dir, table, encoding=encoding),
        columns,
        records_dir,
    )
