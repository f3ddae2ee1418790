"""Parse raw model calls. ``token_ids`` holds ``prompt_len`` prompt ids, then the generated ids, or null on failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    when,
)

from pairloom.functions.text import strip_whitespace
from pairloom.functions.times import elapsed_seconds, utc_day
from pairloom.functions.token_ids import (
    truncate_at_stop_token,
    drop_prompt_tokens,
    truncate_tokens,
)
from pairloom.models.base import GenerationSettings
from pairloom.models.vocabulary import Vocabulary
from pairloom.operators import subwords
from pairloom.operators.latest import CALL_KEY, CALL_ORDER, get_latest_rows

MAX_NEW_TOKENS = GenerationSettings.max_new_tokens


def with_answers(
    calls_df: DataFrame, vocabulary: Vocabulary, max_new_tokens: int = MAX_NEW_TOKENS
) -> DataFrame:
    """Replace ``token_ids`` with ``new_ids`` (the generated ids before the stop token) and ``stop_reason``.

    The prompt is removed first because chat prompts also contain end-of-turn ids.
    """
    stop_token_id = get("generated_ids", size("new_ids"))
    stop_reason = (
        when(isnull("token_ids"), "failed")
        .when(stop_token_id == vocabulary.eos_id, "eos")
        .when(stop_token_id == vocabulary.end_turn_id, "end_of_turn")
        .when(size("new_ids") == max_new_tokens, "length")
        .otherwise("incomplete")
    )
    generated_ids = truncate_tokens(
        drop_prompt_tokens("token_ids", "prompt_len"), max_new_tokens
    )
    return (
        calls_df.withColumn("generated_ids", generated_ids)
        .withColumn(
            "new_ids", truncate_at_stop_token("generated_ids", vocabulary.stop_ids)
        )
        .withColumn("stop_reason", stop_reason)
        .drop("token_ids", "generated_ids")
    )


def decode_answer(new_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode generated ids to text, stripping only leading and trailing whitespace."""
    return strip_whitespace(subwords.decode(new_ids, vocabulary))


def get_latest_translations(
    calls_df: DataFrame, vocabulary: Vocabulary, key: Sequence[str] = CALL_KEY
) -> DataFrame:
    """Return the decoded answer and stop reason of the latest successful call per key.

    Prompts are dropped before the shuffle, and superseded calls are never decoded.
    """
    answers_df = with_answers(calls_df.where(isnotnull("token_ids")), vocabulary)
    return get_latest_rows(
        answers_df.select(*key, *CALL_ORDER, "stop_reason", "new_ids"), key, CALL_ORDER
    ).select(
        *key,
        "generation_id",
        "finished_at",
        "stop_reason",
        decode_answer("new_ids", vocabulary).alias("translated"),
    )


def aggregate_calls(calls_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Deduplicate calls, then aggregate call count, token usage and mean duration per system and stop reason."""
    metrics_df = with_answers(calls_df, vocabulary).select(
        "generation_id",
        "system",
        "stop_reason",
        "prompt_len",
        coalesce(array_size("new_ids"), lit(0)).alias("n_new"),
        elapsed_seconds("started_at", "finished_at").alias("seconds"),
    )
    return (
        metrics_df.distinct()
        .groupBy("system", "stop_reason")
        .agg(
            count("*").alias("n_calls"),
            F.sum("prompt_len").alias("prompt_tokens"),
            F.sum("n_new").alias("new_tokens"),
            avg("seconds").alias("mean_seconds"),
        )
    )


def compute_latency_percentiles(
    calls_df: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute latency percentiles of successful calls per system and UTC day, with a rank error of at most 0.01%."""
    latencies_df = calls_df.where(isnotnull("token_ids")).select(
        "generation_id",
        "system",
        utc_day("finished_at").alias("day"),
        elapsed_seconds("started_at", "finished_at").alias("seconds"),
    )
    percentiles = percentile_approx(
        "seconds", [percent / 100 for percent in percents], 10_000
    )
    return (
        latencies_df.dropna(subset=["seconds"])
        .distinct()
        .groupBy("system", "day")
        .agg(
            count("*").alias("n_calls"),
            *(
                percentiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(percents)
            ),
        )
    )
