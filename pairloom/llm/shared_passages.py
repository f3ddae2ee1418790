"""Find passages shared between documents, with the minimum length measured in words rather than bytes.

Each word is encoded as a fixed-width code before running the suffix sort in ``repeats``. Documents are first split into
runs that contain each distinct window once, so any repeat the sort finds comes from two different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id

from pairloom.llm.batches import Batches, Columns, map_batches, slice_text_batches
from pairloom.llm.documents import select_texts
from pairloom.llm.hashing import BASE, mix64
from pairloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_bounds
from pairloom.llm.repeats import RepeatFinder
from pairloom.llm.staging import keep, short_lived_results, staging
from pairloom.llm.words import hash_words, get_window_starts

PASSAGE_WORDS = 51

_CODE = np.dtype("<u4")


def count_shared_words(
    documents: DataFrame, min_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``n_shared_words`` for documents that share ``min_words`` consecutive words with another.

    ``n_shared_words`` counts the words covered by shared windows. A window repeated within a document counts only at
    its first occurrence. Words are split on ASCII whitespace and compared by 32-bit hash.

    Null texts have no words, long texts are not truncated, and empty input returns no rows. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    spark = documents.sparkSession
    width = _CODE.itemsize
    with staging(spark, "coded-words") as stage:
        encode = partial(_encode_runs, window=min_words)
        runs = map_batches(
            select_texts(documents),
            encode,
            "source_id long, first_word long, text binary",
        )
        runs = stage(runs.withColumn("doc_id", monotonically_increasing_id()))
        with short_lived_results(spark):
            matches = RepeatFinder(width * min_words).matches(
                runs.select("doc_id", "text")
            )
            word_span_exprs = (
                f"first_word + (start + {width - 1}) div {width}",
                f"first_word + `end` div {width}",
            )
            word_matches = matches.join(runs, "doc_id").selectExpr(
                "source_id", *word_span_exprs
            )
            spans = stage(word_matches.toDF("doc_id", "start", "end"))
        preceding_rows = (
            Window.partitionBy("doc_id")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_new = greatest(
            col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
        )
        counts = (
            spans.withColumn("n_new", n_new)
            .groupBy("doc_id")
            .agg(F.sum("n_new").alias("n_shared_words"))
        )
        return keep(counts, "shared-words")


def _encode_runs(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = hash_words(batch["text"])
        starts = get_window_starts(words, window)
        row_idx, starts = starts.owners(), starts.values
        is_first = ~pd.Index(
            _window_hashes(words.values, window)[starts] + row_idx.astype(np.uint64)
        ).duplicated()
        row_idx = row_idx[is_first]
        starts = starts[is_first]
        bounds = run_bounds(row_idx, starts - np.arange(len(starts)))
        row_idx = row_idx[bounds[:-1]]
        starts = starts[bounds[:-1]]
        lengths = np.diff(bounds) + window - 1
        codes = Ragged(
            words.values.astype(_CODE)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )
        yield batch["doc_id"].take(row_idx), starts - words.offsets[
            row_idx
        ], codes.to_binary()


def _window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash each sliding window of ``window`` words by repeatedly combining the hashes of two shorter windows."""
    span = 1
    while span < window:
        step = min(span, window - span)
        hashes = mix64(hashes[:-step] * np.uint64(BASE) + hashes[step:])
        span = span + step
    return hashes
