"""Input validation and turn ordering shared by all conversation operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnotnull, lit, row_number

from pairloom.llm.ranking import with_positions
from pairloom.llm.staging import Stage
from pairloom.operators.skew import join_word_list
from pairloom.sources.tables import require_columns

# Conversations with more rows than this are split across tasks to avoid skew.
LONG_CONVERSATION_TURNS = 4096
TURN_ORDER = ("turn", "role", "text")


def select_turns(conversations: DataFrame, missing_role: str = "") -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping rows with a null id. Null texts become empty."""
    require_columns(
        conversations, ["conv_id", *TURN_ORDER], "The table of conversations"
    )
    return conversations.where(isnotnull("conv_id")).select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce("role", lit(missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def split_by_length(
    turns: DataFrame, limit: int, stage: Stage
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into conversations with at most ``limit`` rows and longer ones (``None`` if there are none)."""
    long_ids = stage(
        turns.groupBy("conv_id").count().where(col("count") > limit).select("conv_id")
    )
    if long_ids.isEmpty():
        return turns, None
    short_df, long_df = (
        join_word_list(turns, long_ids, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    return short_df, long_df


def number_turns(
    conversations: DataFrame,
    stage: Stage,
    skew_threshold: int = LONG_CONVERSATION_TURNS,
) -> DataFrame:
    """Apply ``select_turns`` and renumber each conversation from 1, ordering by turn (nulls first), role and text."""
    short_df, long_df = split_by_length(
        select_turns(conversations), skew_threshold, stage
    )
    numbered = short_df.withColumn(
        "turn", row_number().over(Window.partitionBy("conv_id").orderBy(*TURN_ORDER))
    )
    if long_df is not None:
        ranked = with_positions(long_df, "conv_id", TURN_ORDER, stage)
        numbered = numbered.unionByName(
            ranked.withColumn("turn", col("position") + 1).drop("position", "width")
        )
    return numbered.withColumn("turn", col("turn").cast("long"))
