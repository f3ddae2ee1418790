"""One-to-one word alignment for METEOR scoring.

Synonymy is not transitive, so the reference word available to a hypothesis word depends on the matches of the words
after it. This greedy pass is the only scoring step that runs in Python. It needs no shuffle if the lookup tables are
small enough to broadcast; otherwise, each row is joined with the few entries it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
)

from pairloom.functions.meteor import STAGES
from pairloom.functions.ngrams import lowercase_tokens
from pairloom.operators.layout import BROADCAST_LIMIT_BYTES, collect_if_small
from pairloom.operators.skew import join_salted
from pairloom.sources.tables import ensure_key_column

ALIGNMENT_TYPE = "array<struct<ref_pos: int, stage: tinyint>>"

Stems = Mapping[str, str]
# Synonyms are stored as dict keys because intersecting two key views only iterates over the smaller one.
Synonyms = Mapping[str, dict[str, None]]

_EXACT, _STEM, _SYNONYM = range(len(STAGES))
_ROW_ID_COLUMN = "aligned_row"


@dataclass(frozen=True)
class Thesaurus:
    """Lookup tables for the stem and synonym matching stages.

    ``stems`` maps each unique ``word`` to its ``stem``. ``synonyms`` maps a hypothesis ``stem`` to each ``synonym``
    it can match in the reference.
    """

    stems: DataFrame
    synonyms: DataFrame
    broadcast_limit: int = BROADCAST_LIMIT_BYTES

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """A broadcast variable holding both tables as dictionaries, or None if they exceed the broadcast limit."""
        entries_df = self.stems.select(
            lit(True).alias("is_stem"), "word", col("stem").alias("entry")
        ).union(self.synonyms.select(lit(False), "stem", "synonym"))
        if (collected := collect_if_small(entries_df, self.broadcast_limit)) is None:
            return None
        rows = list(zip(*collected.to_pydict().values()))
        stems = {word: stem for is_stem, word, stem in rows if is_stem}
        synonyms = _build_synonym_index(
            (stem, synonym) for is_stem, stem, synonym in rows if not is_stem
        )
        return entries_df.sparkSession.sparkContext.broadcast((stems, synonyms))


def with_alignment(df: DataFrame, thesaurus: Thesaurus | None) -> DataFrame:
    """Add the case-insensitive ``alignment`` of ``hyp_tokens`` with ``ref_tokens``.

    Without a thesaurus, only exact matches are aligned.
    """
    text_cols = [
        array_join(tokens_col, " ") for tokens_col in ("hyp_tokens", "ref_tokens")
    ]
    if thesaurus is not None and thesaurus.broadcast is None:

        @arrow_udf(ALIGNMENT_TYPE)
        def align_with_row_lookups(
            hyps: pa.Array, refs: pa.Array, stems: pa.Array, synonyms: pa.Array
        ) -> pa.Array:
            entries = zip(stems.to_pylist(), synonyms.to_pylist())
            lookups = (
                (dict(row_stems or ()), _build_synonym_index(row_synonyms or ()))
                for row_stems, row_synonyms in entries
            )
            return _align_batch(hyps, refs, lookups)

        alignment = align_with_row_lookups(*text_cols, "own_stems", "own_synonyms")
        return _join_thesaurus_entries(df, thesaurus).select(
            *df.columns, alignment.alias("alignment")
        )

    broadcast_lookups = thesaurus.broadcast if thesaurus else None

    @arrow_udf(ALIGNMENT_TYPE)
    def align(hyps: pa.Array, refs: pa.Array) -> pa.Array:
        return _align_batch(
            hyps,
            refs,
            repeat(broadcast_lookups.value if broadcast_lookups else ({}, {})),
        )

    return df.withColumn("alignment", align(*text_cols))


def align_words(
    hyp: list[str], ref: list[str], stems: Stems, synonyms: Synonyms
) -> tuple[list[int], list[int]]:
    """Return the matched reference position (-1 if unmatched) and the matching stage for each hypothesis word.

    Each stage scans the unmatched hypothesis words right to left and picks the last eligible unmatched reference word.
    Available reference positions are kept in one stack per word form, so the pass is linear in the text length.
    """
    available = _group_by_key(zip(ref, range(len(ref))))
    positions = [
        stack.pop() if (stack := available.get(word)) else -1 for word in reversed(hyp)
    ][::-1]
    stages = [_EXACT] * len(hyp)

    unmatched = [
        (i, stems.get(hyp[i], hyp[i]))
        for i in reversed(range(len(hyp)))
        if positions[i] < 0
    ]
    available = _group_by_key(
        (stems.get(ref[j], ref[j]), j)
        for j in sorted(chain.from_iterable(available.values()))
    )
    for i, stem in unmatched:
        if stack := available.get(stem):
            positions[i], stages[i] = stack.pop(), _STEM

    for i, stem in unmatched:
        if positions[i] < 0 and stem in synonyms:
            stacks = [
                available[synonym]
                for synonym in synonyms[stem].keys() & available.keys()
                if available[synonym]
            ]
            if stacks:
                positions[i], stages[i] = (
                    max(stacks, key=lambda stack: stack[-1]).pop(),
                    _SYNONYM,
                )
    return positions, stages


def _align_batch(
    hyps: pa.Array, refs: pa.Array, lookups: Iterable[tuple[Stems, Synonyms]]
) -> pa.Array:
    offsets, positions, stages = [0], [], []
    for hyp, ref, (stems, synonyms) in zip(hyps.to_pylist(), refs.to_pylist(), lookups):
        row_positions, row_stages = align_words(
            hyp.lower().split(), ref.lower().split(), stems, synonyms
        )
        positions += row_positions
        stages += row_stages
        offsets.append(len(positions))
    ref_pos = np.array(positions, np.int32)
    matches = pa.StructArray.from_arrays(
        [ref_pos, np.array(stages, np.int8)],
        names=["ref_pos", "stage"],
        mask=pa.array(ref_pos < 0),
    )
    return pa.ListArray.from_arrays(offsets, matches)


def _group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def _build_synonym_index(pairs: Iterable[tuple[str, str]]) -> Synonyms:
    return {
        stem: dict.fromkeys(synonyms) for stem, synonyms in _group_by_key(pairs).items()
    }


def _join_thesaurus_entries(df: DataFrame, thesaurus: Thesaurus) -> DataFrame:
    """Join each row with the [word, stem] and [stem, synonym] entries for its tokens.

    Words are deduplicated within each row before the join, and salting spreads frequent words across several tasks.
    """
    keyed_df = ensure_key_column(df, _ROW_ID_COLUMN)

    def lookup_stems(tokens_col: str) -> DataFrame:
        words_df = keyed_df.select(
            _ROW_ID_COLUMN,
            explode(array_distinct(lowercase_tokens(tokens_col))).alias("word"),
        )
        return join_salted(words_df, thesaurus.stems, "word", "left").withColumn(
            "stem", coalesce("stem", "word")
        )

    def collect_per_row(
        entries_df: DataFrame, key_col: str, value_col: str, output_col: str
    ) -> DataFrame:
        return entries_df.groupBy(_ROW_ID_COLUMN).agg(
            collect_set(array(key_col, value_col)).alias(output_col)
        )

    hyp_df = lookup_stems("hyp_tokens")
    ref_df = lookup_stems("ref_tokens")
    stems_df = hyp_df.unionByName(ref_df).where("stem != word")
    synonyms_df = join_salted(hyp_df, thesaurus.synonyms.distinct(), "stem").join(
        ref_df.withColumnRenamed("stem", "synonym"),
        [_ROW_ID_COLUMN, "synonym"],
        "left_semi",
    )
    return keyed_df.join(
        collect_per_row(stems_df, "word", "stem", "own_stems"), _ROW_ID_COLUMN, "left"
    ).join(
        collect_per_row(synonyms_df, "stem", "synonym", "own_synonyms"),
        _ROW_ID_COLUMN,
        "left",
    )
