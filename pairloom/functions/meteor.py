"""Compute METEOR (Banerjee and Lavie 2005) from a word alignment.

An alignment has one element per hypothesis token: null if the token is unmatched, otherwise the aligned reference
position and the index of the stage that matched it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    equal_null,
    get,
    isnotnull,
    size,
    transform,
    when,
)

STAGES = ("exact", "stem", "synonym")

# Standard METEOR parameters: the recall weight, and the exponent and maximum of the fragmentation penalty.
RECALL_WEIGHT = 0.9
PENALTY_EXPONENT = 3
MAX_PENALTY = 0.5


def ref_positions(alignment: Column | str, stage: str | None = None) -> Column:
    """Return each hypothesis token's reference position or null, optionally using only matches from ``stage``."""
    if stage is None:
        return transform(alignment, lambda match: match["ref_pos"])
    return transform(
        alignment,
        lambda match: when(match["stage"] == STAGES.index(stage), match["ref_pos"]),
    )


def count_matches(positions: Column | str) -> Column:
    return size(array_compact(positions))


def count_chunks(positions: Column | str) -> Column:
    """Count maximal runs of matches that are contiguous in both texts. Pass a column reference, not an expression."""
    chunk_starts = F.filter(
        positions,
        lambda pos, i: isnotnull(pos) & ~equal_null(get(positions, i - 1), pos - 1),
    )
    return size(chunk_starts)


def score(
    num_matches: Column, num_chunks: Column, hyp_len: Column, ref_len: Column
) -> Column:
    """Compute the recall-weighted F-mean with a fragmentation penalty, or 0 if there are no matches."""
    f_mean = num_matches / (RECALL_WEIGHT * ref_len + (1 - RECALL_WEIGHT) * hyp_len)
    penalty = MAX_PENALTY * F.pow(num_chunks / num_matches, PENALTY_EXPONENT)
    return when(num_matches > 0, f_mean * (1 - penalty)).otherwise(0.0)
