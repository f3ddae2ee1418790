"""Render conversations stored as one row per turn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, repeat, shiftright

from pairloom.functions.prompts import (
    ChatTemplate,
    append_generation_prompt,
    render_turn,
)
from pairloom.functions.text import concat_ordered

TURNS_PER_CHUNK_BITS = 10


def render_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per ``conv_id`` with its turns rendered by the chat template, followed by a generation prompt.

    Turns are ordered by turn number (nulls last), role and text. Aggregation is staged to distribute long
    conversations across the cluster: duplicate turns are counted, each chunk of 1,024 turn numbers is concatenated,
    and only the rendered chunks are merged into the final row.
    """
    turn_counts_df = (
        turns_df.fillna("", ["role", "text"])
        .groupBy("conv_id", "turn", "role", "text")
        .count()
    )
    repeated_turn = repeat(
        render_turn("role", "text", template), col("count").cast("int")
    )
    chunks_df = turn_counts_df.groupBy(
        "conv_id", shiftright("turn", TURNS_PER_CHUNK_BITS).alias("stretch")
    ).agg(
        F.sum("count").alias("n_turns"),
        concat_ordered(repeated_turn, "turn", "role", "text").alias("rendered"),
    )
    return chunks_df.groupBy("conv_id").agg(
        F.sum("n_turns").cast("int").alias("n_turns"),
        append_generation_prompt(
            concat_ordered(col("rendered"), isnull("stretch"), "stretch"), template
        ).alias("rendered"),
    )
