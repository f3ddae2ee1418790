"""Format chosen and rejected conversations as preference training rows with one prompt and two masked completions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    dense_rank,
    expr,
    lit,
    struct,
    when,
)

from pairloom.functions.prompts import ChatTemplate
from pairloom.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from pairloom.llm.ragged import Ragged, lengths_to_offsets
from pairloom.llm.ranking import with_positions
from pairloom.llm.staging import Stage, keep
from pairloom.llm.tokens import Encoder
from pairloom.llm.turns import (
    LONG_CONVERSATION_TURNS,
    TURN_ORDER,
    split_by_length,
    select_turns,
)
from pairloom.operators.skew import join_salted
from pairloom.shipping import broadcast_object

_SCHEMA = (
    "conv_id long, part long, n_parts long, n_prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<tinyint>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<tinyint>, trainable boolean"
)
_SIDE_COLUMNS = ("in_chosen", "in_rejected")
_UNNUMBERED = (1 << 63) - 1


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = LONG_CONVERSATION_TURNS,
) -> DataFrame:
    """Split each conversation pair into a prompt (the longest common prefix of turns) and two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Turns are compared by position, so the two sides may
    use different numbering. The common prefix is rendered and tokenised once, as ``prompt`` and ``prompt_ids``. Each
    completion has text, token ids and a loss mask, which is 1 for the content and end marker of the answering role's
    turns and 0 elsewhere. Markers inside a turn's text are encoded as plain text. A row is ``trainable`` if it holds a
    complete pair and both completions contain an answer; identical and one-sided pairs are returned but not trainable.

    Each pair produces one row, unless it exceeds ``turns_per_row`` turns. It is then split into ``n_parts`` rows, to be
    concatenated in ``part`` order, so that no task has to hold an arbitrarily long conversation.

    Ties on ``turn`` are broken by role and text, and null turn numbers sort last. Rows are deduplicated, a null role
    defaults to ``user``, and a null text to the empty string. Rows with a null ``conv_id`` are dropped and other
    columns are ignored. Text is never truncated. Empty input produces empty output.
    """
    turns = _prepare_turns(chosen, True).unionByName(_prepare_turns(rejected, False))
    stage = partial(keep, name="long-pairs")
    position = col("position")
    is_answer = col("role") == template.answering_role
    pair_aggs = {
        "fork": F.min(when(col("in_chosen") != col("in_rejected"), position)),
        "last_position": F.max(position),
        **{
            f"answer_{side}": F.max(when(col(side) & is_answer, position))
            for side in _SIDE_COLUMNS
        },
    }
    part = expr(f"position div {turns_per_row}")
    short_df, long_df = split_by_length(turns, turns_per_row, stage)
    annotated_df = _mark_short_pairs(short_df, pair_aggs)
    if long_df is not None:
        annotated_df = annotated_df.unionByName(
            _mark_long_pairs(long_df, pair_aggs, stage).repartition("conv_id", part)
        )
    both_have_answer = expr(
        "coalesce(answer_in_chosen >= fork AND answer_in_rejected >= fork, false)"
    )
    flagged_df = annotated_df.select(
        *("conv_id", "position", "role", "text", *_SIDE_COLUMNS, part.alias("part")),
        expr(f"last_position div {turns_per_row} + 1").alias("n_parts"),
        (both_have_answer & (col("last_position") < turns_per_row)).alias("trainable"),
        coalesce(position < col("fork"), lit(True)).alias("is_shared"),
        (position == 0).alias("is_first"),
    )
    writer = broadcast_object(_TurnWriter(Encoder(vocabulary, plain=True), template))
    return map_batches(
        flagged_df.sortWithinPartitions("conv_id", "position"),
        partial(_format_batches, writer=writer),
        _SCHEMA,
    )


def _prepare_turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    columns = {"turn": coalesce("turn", lit(_UNNUMBERED)), "is_chosen": lit(is_chosen)}
    return select_turns(conversations, missing_role="user").withColumns(columns)


def _mark_short_pairs(df: DataFrame, pair_aggs: dict[str, Column]) -> DataFrame:
    """Rank and align the turns of short pairs and add the per-pair aggregates, using a single shuffle."""
    side_window = Window.partitionBy("conv_id", "is_chosen").orderBy(*TURN_ORDER)
    turns = _align_turns(
        df.repartition("conv_id").withColumn(
            "position", dense_rank().over(side_window) - 1
        )
    )
    return turns.withColumns(
        {
            name: agg.over(Window.partitionBy("conv_id"))
            for name, agg in pair_aggs.items()
        }
    )


def _mark_long_pairs(
    df: DataFrame, pair_aggs: dict[str, Column], stage: Stage
) -> DataFrame:
    deduplicated_df = stage(df.distinct()).withColumn(
        "side", struct("conv_id", "is_chosen")
    )
    turns = stage(
        _align_turns(with_positions(deduplicated_df, "side", TURN_ORDER, stage))
    )
    pair_stats = turns.groupBy("conv_id").agg(
        *(agg.alias(name) for name, agg in pair_aggs.items())
    )
    return join_salted(turns, pair_stats, "conv_id")


def _align_turns(df: DataFrame) -> DataFrame:
    """Merge turns that match on both sides at the same position into one row, and flag the sides each row is in."""
    side_flags = bool_or("is_chosen").alias("in_chosen"), bool_or(
        ~col("is_chosen")
    ).alias("in_rejected")
    return df.groupBy("conv_id", "position", "role", "text").agg(*side_flags)


@dataclass(frozen=True)
class _TurnWriter:
    encoder: Encoder
    template: ChatTemplate

    def write(
        self, roles: pa.Array, texts: pa.Array, opens: np.ndarray
    ) -> tuple[Ragged, Ragged, Ragged]:
        """Return each turn's rendered bytes, token ids and loss mask. ``opens`` flags a conversation's first turn."""
        template, n = self.template, len(texts)
        openings = pc.if_else(opens, template.opening, "")
        headers = pc.binary_join_element_wise(roles, template.after_role, "")
        rendered = pc.binary_join_element_wise(
            openings, template.start_turn, headers, texts, template.end_turn, ""
        )
        encoded = self.encoder.encode(
            pa.concat_arrays([openings, headers, texts])
        ).to_binary()
        marker_ids = [
            self._marker_id(template.start_turn, 1),
            self._marker_id(template.end_turn, 0),
        ]
        segments = pa.concat_arrays(
            [encoded, Ragged(np.array(marker_ids, "<u4"), np.arange(3)).to_binary()]
        )

        turn_idx = np.arange(n)
        layout = np.column_stack(
            [
                turn_idx,
                np.full(n, 3 * n),
                n + turn_idx,
                2 * n + turn_idx,
                np.full(n, 3 * n + 1),
            ]
        )
        ids = Ragged.of_bytes(segments.take(layout.ravel()), "<i4")
        segment_mask = np.zeros(layout.shape, np.int8)
        segment_mask[
            pc.equal(roles, template.answering_role).to_numpy(zero_copy_only=False), -2:
        ] = 1
        offsets = ids.offsets[:: layout.shape[1]]
        loss_mask = np.repeat(segment_mask.ravel(), ids.lengths)
        return (
            Ragged.of_bytes(rendered),
            Ragged(ids.values, offsets),
            Ragged(loss_mask, offsets),
        )

    def _marker_id(self, marker: str, fallback_offset: int) -> int:
        """Return a marker's token id. Out-of-vocabulary markers get the first unused ids: end of turn, then start."""
        token_id = self.encoder.token_id(marker)
        return self.encoder.size + fallback_offset if token_id is None else token_id


def _format_batches(batches: Batches, writer: Broadcast) -> Iterator[Columns]:
    for turns, bounds in rebatch_by_group(batches, ["conv_id", "part"]):
        is_shared, in_chosen, in_rejected, is_first = (
            turns[name].to_numpy(zero_copy_only=False)
            for name in ("is_shared", *_SIDE_COLUMNS, "is_first")
        )
        encoded_turns = writer.value.write(
            turns["role"].cast(pa.string()), turns["text"].cast(pa.string()), is_first
        )
        first_rows = turns.select(["conv_id", "part", "n_parts", "trainable"]).take(
            bounds[:-1]
        )
        yield (
            first_rows["conv_id"],
            first_rows["part"],
            first_rows["n_parts"],
            np.add.reduceat(is_shared, bounds[:-1], dtype=np.int64),
            *_concat_flagged_turns(encoded_turns, is_shared, bounds)[:2],
            *_concat_flagged_turns(encoded_turns, in_chosen & ~is_shared, bounds),
            *_concat_flagged_turns(encoded_turns, in_rejected & ~is_shared, bounds),
            first_rows["trainable"],
        )


def _concat_flagged_turns(
    encoded_turns: tuple[Ragged, Ragged, Ragged], flags: np.ndarray, bounds: np.ndarray
) -> Columns:
    """Concatenate the text, token ids and loss mask of the flagged turns for each output row."""
    text, ids, mask = (
        turns.take(np.flatnonzero(flags)).regroup(lengths_to_offsets(flags)[bounds])
        for turns in encoded_turns
    )
    return text.to_binary(), ids.to_lists(), mask.to_lists()
