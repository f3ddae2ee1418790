"""Preprocess token id arrays for training and postprocess them after generation. Null arrays stay null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    array_size,
    concat,
    least,
    lit,
)


def truncate_tokens(ids: Column | str, length: int) -> Column:
    """Keep the first ``length`` token ids."""
    return F.slice(ids, 1, length)


def pad_tokens(ids: Column | str, length: int, pad_id: int) -> Column:
    """Right-pad to ``length`` with ``pad_id``. Longer arrays are left unchanged."""
    return concat(ids, _repeat(pad_id, length - array_size(ids)))


def attention_mask(ids: Column | str, length: int) -> Column:
    """Build an attention mask of size ``length``: 1 for real tokens, then 0 for padding.

    Pass the unpadded ids, because the pad id can also occur as a real token.
    """
    num_tokens = array_size(truncate_tokens(ids, length))
    return concat(_repeat(1, num_tokens), _repeat(0, length - num_tokens))


def drop_prompt_tokens(ids: Column | str, prompt_len: Column | str) -> Column:
    """Drop the echoed prompt tokens. Return an empty array if there are no tokens after the prompt."""
    size = array_size(ids)
    return F.slice(ids, least(prompt_len, size) + 1, size)


def truncate_at_stop_token(ids: Column | str, stop_ids: Sequence[int]) -> Column:
    """Return the ids before the first stop token, or all ids if there is none."""
    terminated_ids = concat(ids, array(*map(lit, stop_ids)))
    first_stop_pos = array_min(
        array(*(array_position(terminated_ids, stop_id) for stop_id in stop_ids))
    )
    return F.slice(ids, 1, first_stop_pos.cast("int") - 1)


def _repeat(value: int, count: Column) -> Column:
    return array_repeat(lit(value).cast("long"), count)
