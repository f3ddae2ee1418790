"""Build fixed-length training examples from sentence pairs and measure the resulting truncation and padding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pairloom.functions.prompts import (
    TRAINING_TEMPLATE,
    fill_template,
    get_template_prefix,
)
from pairloom.functions.token_ids import attention_mask, pad_tokens, truncate_tokens
from pairloom.models.vocabulary import Vocabulary
from pairloom.operators import subwords
from pairloom.operators.corpus import SIDES
from pairloom.operators.skew import with_prefix_sum
from pairloom.sources.folders import store
from pairloom.sources.splits import TRAIN

SEQUENCE_LENGTH = 128


def with_prompts(pairs_df: DataFrame, template: str = TRAINING_TEMPLATE) -> DataFrame:
    """Add ``prompt``: the template filled with the pair's source and target text."""
    return pairs_df.withColumn("prompt", fill_template(template))


def drop_text_columns(prompts_df: DataFrame) -> DataFrame:
    """Drop the source and target columns. The prompt contains both, so the trainer does not need them."""
    return prompts_df.drop(*SIDES)


def encode_prompts(
    prompts_df: DataFrame, vocabulary: Vocabulary, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Replace source and target with fixed-length ids and a mask. ``n_tokens`` and ``truncated`` track truncation."""
    encoded_df = drop_text_columns(prompts_df).withColumn(
        "all_ids", subwords.encode("prompt", vocabulary)
    )
    return encoded_df.withColumns(
        {
            "input_ids": pad_tokens(
                truncate_tokens("all_ids", max_length), max_length, vocabulary.pad_id
            ),
            "attention_mask": attention_mask("all_ids", max_length),
            "n_tokens": array_size("all_ids"),
            "truncated": array_size("all_ids") > max_length,
        }
    ).drop("all_ids")


def build_training_batches(
    pairs_df: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    epochs: int,
    batch_size: int,
    seed: int,
    scratch_dir: str,
) -> DataFrame:
    """Encode the pairs and group them into sorted, consecutive batches for each epoch and split.

    Training pairs are ordered by a hash of seed, epoch and id, and other splits by id. Only the ids are ranked, using
    range partitions materialized at ``scratch_dir``. The texts are then joined to their batches, and encoded as padded
    arrays only after the last shuffle.
    """
    group_cols = ["epoch", "split"]
    batch_keys = ["epoch", "split", "batch_no"]
    sort_hash = when(
        col("split") == TRAIN, xxhash64(lit(seed).cast("long"), "epoch", "pair_id")
    )
    ids_df = pairs_df.select(
        "pair_id", "split", explode(sequence(lit(1), lit(epochs))).alias("epoch")
    )
    partitioned_df = ids_df.withColumn("lot", sort_hash).repartitionByRange(
        *group_cols, "lot", "pair_id"
    )
    partitioned_df = store(
        partitioned_df.withColumn("range", spark_partition_id()), scratch_dir
    )
    ranked_df = with_prefix_sum(
        partitioned_df, "place", lit(1), col("range"), ["lot", "pair_id"], group_cols
    )
    assignments_df = ranked_df.selectExpr(
        "pair_id", "epoch", "place", f"place div {batch_size} + 1 AS batch_no"
    )

    encoded_df = encode_prompts(
        with_prompts(
            pairs_df.join(assignments_df, "pair_id").repartitionByRange(*batch_keys)
        ),
        vocabulary,
        max_length,
    )
    examples = sort_array(
        collect_list(struct("place", "pair_id", "input_ids", "attention_mask"))
    )
    return (
        encoded_df.groupBy(*batch_keys)
        .agg(count("*").cast("int").alias("n_pairs"), examples.alias("members"))
        .selectExpr(
            *batch_keys,
            "n_pairs",
            "members.pair_id AS pair_ids",
            "members.input_ids",
            "members.attention_mask",
        )
        .sortWithinPartitions(*batch_keys)
    )


def compute_truncation_stats(
    pairs_df: DataFrame,
    vocabulary: Vocabulary,
    max_lengths: Sequence[int],
    template: str = TRAINING_TEMPLATE,
) -> DataFrame:
    """Count truncated prompts, fully truncated targets, lost tokens and padding per split and candidate length."""
    counts_df = pairs_df.select(
        "split",
        subwords.count_tokens(fill_template(template), vocabulary).alias("n_tokens"),
        subwords.count_tokens(
            fill_template(get_template_prefix(template, "output")), vocabulary
        ).alias("before_target"),
    )
    excess_tokens = col("n_tokens") - col("max_length")
    return (
        counts_df.withColumn("max_length", explode(lit(sorted(set(max_lengths)))))
        .groupBy("split", "max_length")
        .agg(
            count("*").alias("n_prompts"),
            count_if(excess_tokens > 0).alias("n_truncated"),
            count_if(col("before_target") >= col("max_length")).alias("n_target_lost"),
            F.sum(greatest(excess_tokens, lit(0))).alias("tokens_lost"),
            F.sum(greatest(-excess_tokens, lit(0))).alias("pad_tokens"),
        )
    )


def compute_length_percentiles(
    prompts_df: DataFrame, vocabulary: Vocabulary, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of prompt length in tokens per split, with a rank error of at most 0.01%."""
    counts_df = prompts_df.select(
        "split", subwords.count_tokens("prompt", vocabulary).alias("n_tokens")
    )
    summary_df = counts_df.groupBy("split").agg(
        count("*").alias("n_prompts"),
        lit(list(percentiles)).alias("percent"),
        percentile_approx(
            "n_tokens", [percentile / 100 for percentile in percentiles], 10_000
        ).alias("n_tokens"),
    )
    exploded_df = summary_df.select(
        "split", "n_prompts", inline(arrays_zip("percent", "n_tokens"))
    )
    return exploded_df.select("split", "percent", "n_prompts", "n_tokens")
