"""Jobs that convert translation pairs and clinical notes into prompts and token ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pairloom.functions.prompts import ChatTemplate, TranslationPrompt, chat_messages
from pairloom.models.vocabulary import Vocabulary, default_vocabulary
from pairloom.operators import chat, corpus, subwords, training_set
from pairloom.operators.corpus import MIN_CHARS, SIDES
from pairloom.operators.layout import repartition_if_small
from pairloom.operators.training_set import SEQUENCE_LENGTH
from pairloom.plans.preparation import read_domain_pairs
from pairloom.sources.folders import WRITE_OPTIONS, make_unique_path, scratch_folder
from pairloom.sources.splits import TRAINING_SPLITS, read_csv_splits, write_splits
from pairloom.sources.tables import read_table, ensure_key_column


def build_prompt_dataset(
    spark: SparkSession, data_dir: str, processed_csvs: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a tagged training prompt to each processed train and validation pair.

    Pairs are read from the raw corpus, or from ``processed_csvs``, which maps split names to CSV paths. If any of
    those files lacks a ``pair_id`` column, all ids are regenerated.
    """
    if processed_csvs:
        df = read_csv_splits(
            spark, processed_csvs, required=SIDES, multi_line=False
        ).fillna("", list(SIDES))
        pairs = ensure_key_column(df, "pair_id").select(
            col("pair_id").cast("long"), "split", *SIDES
        )
    else:
        pairs = corpus.normalize_pairs(read_domain_pairs(spark, data_dir))
    return training_set.with_prompts(pairs)


def trainable_prompts(
    spark: SparkSession, data_dir: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Build prompts for medical pairs whose source and target are both present and long enough after normalisation."""
    return training_set.with_prompts(
        corpus.normalize_and_cleanse(read_domain_pairs(spark, data_dir), min_chars)
    )


def preview_splits(spark: SparkSession, data_dir: str, index: int = 1) -> DataFrame:
    """Return one prompt per split (the second by default) to check the format before training."""
    sample_pairs = corpus.get_nth_pair_per_split(
        read_domain_pairs(spark, data_dir), TRAINING_SPLITS, index
    )
    return training_set.with_prompts(
        corpus.normalize_pairs(sample_pairs.select("split", "pair_id", *SIDES))
    )


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode prompts as ``length`` token ids with an attention mask, and write the train and validation splits."""
    pairs = _load_repartitioned_pairs(spark, data_dir)
    return save_training_set(
        pairs, out_dir or make_unique_path(spark, "training-set"), vocabulary, length
    )


def save_training_set(
    pairs: DataFrame,
    out_dir: str,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode processed pairs, save them by split under ``out_dir/training_set`` and return the saved rows."""
    encoded = training_set.encode_prompts(
        training_set.with_prompts(pairs), vocabulary or default_vocabulary(), length
    )
    return write_splits(encoded, f"{out_dir}/training_set").read()


def training_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
    epochs: int = 1,
    batch_size: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Batch the encoded pairs, shuffling the train split for each epoch and keeping the validation split in order.

    Output is written to ``out_dir/batches``, partitioned by epoch and split. File name order matches batch order.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError(
            "There must be at least one epoch, and room for one pair in a batch."
        )
    pairs = corpus.normalize_pairs(read_domain_pairs(spark, data_dir))
    vocabulary = vocabulary or default_vocabulary()
    path = f"{out_dir or make_unique_path(spark, 'training-batches')}/batches"
    with scratch_folder(spark, "batch-order") as scratch_dir:
        batches = training_set.build_training_batches(
            pairs, vocabulary, length, epochs, batch_size, seed, scratch_dir
        )
        batches.write.options(**WRITE_OPTIONS).parquet(
            path, mode="overwrite", partitionBy=["epoch", "split"]
        )
    return spark.read.schema(batches.schema).parquet(path).select(*batches.columns)


def truncation_report(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    lengths: Sequence[int] = (64, 128, 256, 512),
) -> DataFrame:
    """Report prompt truncation and padding for each candidate sequence length."""
    pairs = _load_repartitioned_pairs(spark, data_dir)
    return training_set.compute_truncation_stats(
        pairs, vocabulary or default_vocabulary(), lengths
    )


def approx_prompt_lengths(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    percents: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of prompt length in tokens, to help choose a sequence length."""
    prompts = training_set.with_prompts(_load_repartitioned_pairs(spark, data_dir))
    return training_set.compute_length_percentiles(
        prompts, vocabulary or default_vocabulary(), percents
    )


def tokenize_corpus(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    columns: Sequence[str] = ("en", "ko"),
) -> DataFrame:
    """Encode text columns of the whole corpus into ``COLUMN_ids``, without normalisation or truncation."""
    vocabulary = vocabulary or default_vocabulary()
    df = repartition_if_small(
        read_table(spark, data_dir, "tech_corpus", required=columns)
    )
    return df.select(
        "pair_id",
        *(subwords.encode(name, vocabulary).alias(f"{name}_ids") for name in columns),
    )


def build_chat_messages(
    spark: SparkSession,
    data_dir: str,
    instructions: str = TranslationPrompt.instructions,
) -> DataFrame:
    """Build the system and user messages that request a translation of each note with non-null text."""
    notes = read_table(spark, data_dir, "clinical_notes", required=["text"]).select(
        "note_id", "text"
    )
    messages = chat_messages("text", TranslationPrompt(instructions))
    return (
        notes.dropna(subset=["text"])
        .distinct()
        .select("note_id", messages.alias("messages"))
    )


def encode_chat_prompts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: Vocabulary | None = None,
    instructions: str = TranslationPrompt.instructions,
) -> DataFrame:
    """Encode each note's chat messages as input token ids, ending with the generation prompt."""
    input_ids = subwords.encode_chat("messages", vocabulary or default_vocabulary())
    encoded = build_chat_messages(spark, data_dir, instructions).select(
        "note_id", input_ids.alias("input_ids")
    )
    return encoded.withColumn("prompt_len", size("input_ids"))


def render_chat(
    spark: SparkSession, data_dir: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation with the chat template, ending with the generation prompt."""
    return chat.render_conversations(
        read_table(spark, data_dir, "conversations"), template
    )


def _load_repartitioned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.normalize_pairs(
        repartition_if_small(read_domain_pairs(spark, data_dir))
    )
