"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

Byte n-grams need no vocabulary, work for scripts without spaces, and prevent the model from memorizing individual
documents when it scores its own training corpus. The model is not pruned. See ``word_grams`` for word-level n-grams.

Each n-gram has a single weight: its contribution to the log probability of its last byte, plus its log backoff weight
as a context for the next byte (Heafield, Koehn and Lavie 2012). The log probability of a text is then the sum of the
weights of all its known n-grams, which can be looked up independently.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    element_at,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from pairloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    rebatch_by_group,
)
from pairloom.llm.hash_sets import SortedHashes
from pairloom.llm.hashing import mix64, factorize, sort_hashes
from pairloom.llm.ragged import Ragged, lengths_to_offsets, run_bounds
from pairloom.llm.staging import keep, staging
from pairloom.llm.word_counts import iter_language_slices, language_to_uint64
from pairloom.operators.layout import broadcast_if_small
from pairloom.operators.skew import join_salted
from pairloom.shipping import broadcast_object

ORDER, MAX_ORDER = 3, 6
# Maximum number of frequent n-grams (the head) to broadcast, at 16 to 20 bytes each. The tail is looked up with a join.
HEAD_ENTRIES = 1 << 21
SHARD_ENTRIES = 1 << 16
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Language key of the model pooled over all languages, a fallback for languages with too few texts.
POOLED_LANGUAGE_KEY = 0

# Start-of-text padding and end-of-text marker. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFF, 0xFE
N_SYMBOLS = 256
_LENGTH_SHIFT = 8 * MAX_ORDER
_COMBINED_GRAMS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """``shards`` holds sorted n-gram hashes (``keys``) and their ``weights``; ``is_head`` flags frequent n-grams."""

    order: int
    shards: DataFrame

    def tail(self) -> DataFrame:
        """Return the ``key`` and ``weight`` of each n-gram that is not in the head."""
        tail_shards = self.shards.where(~col("is_head"))
        return tail_shards.select(inline(arrays_zip("keys", "weights"))).toDF(
            "key", "weight"
        )


def train(
    texts: DataFrame, order: int = ORDER, head_entries: int = HEAD_ENTRIES
) -> LanguageModel:
    """Fit the model on the n-grams of ``text`` per ``lang``. Null text counts as empty; null is its own language."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    with staging(texts.sparkSession, "n-grams") as stage:
        inputs = texts.select("text", language_key())
        partial_counts = map_batches(
            inputs, partial(_count, order=order), "language long, gram long, count long"
        )
        top_counts = stage(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            )
        )
        pooled = top_counts.groupBy(
            lit(POOLED_LANGUAGE_KEY).cast("long").alias("language"), "gram"
        ).sum("count")
        counts = stage(_with_lower_orders(top_counts.union(pooled), order))
        entries = stage(
            _compute_weights(
                stage(_apply_discounts(counts, stage(estimate_discounts(counts)))),
                order,
            )
        )
        return LanguageModel(
            order,
            keep(
                _build_sorted_shards(_with_keys(entries), head_entries),
                "language-model",
            ),
        )


def compute_log_perplexities(
    texts: DataFrame, model: LanguageModel, also_pooled: bool = False
) -> DataFrame:
    """Return the ``log_perplexity`` of each ``doc_id`` in nats per byte of ``text``, including the end marker.

    Texts are not shuffled: tasks sum the broadcast head weights and emit only the hashes of the remaining n-grams.
    Unseen languages get the perplexity of random bytes. With ``also_pooled``, the same pass also computes
    ``pooled_log_perplexity`` using the model pooled over all languages.
    """
    head = model.shards.where("is_head").toArrow()
    keys, weights = (
        Ragged.of_lists(head[name].combine_chunks()).values
        for name in ("keys", "weights")
    )
    sort_order, keys = sort_hashes(keys.view(np.uint64))
    head_broadcast = broadcast_object(
        (SortedHashes(keys), np.append(weights[sort_order], np.float32(0)))
    )
    score = partial(
        _score_batches, order=model.order, head=head_broadcast, also_pooled=also_pooled
    )
    schema = "doc_id long, key long, times long, weight double, is_pooled boolean"
    terms = keep(
        map_batches(texts.select("doc_id", "text", language_key()), score, schema),
        "log-probabilities",
    )
    head_broadcast.destroy()

    joined = join_salted(
        terms.where("key IS NOT NULL").drop("weight"), model.tail(), "key"
    )
    tail_terms = joined.selectExpr(
        "doc_id", "is_pooled", "0 AS n_symbols", "times * weight AS weight"
    )
    head_terms = terms.where("key IS NULL").selectExpr(
        "doc_id", "is_pooled", "times AS n_symbols", "weight"
    )
    filters = {"log_perplexity": "NOT is_pooled"} | (
        {"pooled_log_perplexity": "is_pooled"} if also_pooled else {}
    )
    mean_sql = "sum(weight) FILTER (WHERE {0}) / sum(n_symbols) FILTER (WHERE {0})"
    agg_exprs = (
        (math.log(N_SYMBOLS) - expr(mean_sql.format(cond))).alias(name)
        for name, cond in filters.items()
    )
    return head_terms.unionByName(tail_terms).groupBy("doc_id").agg(*agg_exprs)


def language_key() -> Column:
    return xxhash64("lang").alias("language")


def _ngram_suffix(n: int) -> Column:
    return col("gram").bitwiseAND((1 << 8 * n) - 1)


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, whose ``count`` is the continuation count (the number of distinct preceding bytes)."""
    levels = [
        counts.select(
            "language",
            "gram",
            "count",
            col("count").alias("frequency"),
            lit(order).alias("n"),
        )
    ]
    for n in range(order - 1, 0, -1):
        suffixes = levels[-1].groupBy("language", _ngram_suffix(n).alias("gram"))
        agg_exprs = F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        levels.append(suffixes.agg(*agg_exprs).withColumn("n", lit(n)))
    return reduce(DataFrame.unionByName, levels)


def estimate_discounts(counts: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Estimate the three discounts per language and order from the number of n-grams with counts 1 to 4.

    Each row represents ``row_weight`` n-grams.
    """
    n_grams = {
        count: F.sum(when(col("count") == count, row_weight).otherwise(0))
        for count in range(1, 5)
    }
    ratio = try_divide(n_grams[1], n_grams[1] + 2 * n_grams[2])
    estimates = [
        count - (count + 1) * ratio * try_divide(n_grams[count + 1], n_grams[count])
        for count in (1, 2, 3)
    ]
    is_valid = reduce(
        operator.and_,
        [(value > 0) & (value < count) for count, value in enumerate(estimates, 1)],
    )
    discounts = when(is_valid, array(*estimates)).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("language", "n").agg(discounts.alias("discounts"))


def _apply_discounts(counts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Add the discounted probability (``own``) and ``backoff`` weight. Each context has at most 256 n-grams."""
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    ngrams = counts.join(broadcast_if_small(discounts), ["language", "n"])
    ngrams = ngrams.select(
        *counts.columns,
        discount.alias("discount"),
        shiftright("gram", 8).alias("context"),
    )
    window = Window.partitionBy("language", "n", "context")
    total = F.sum("count").over(window)
    columns = {
        "own": (col("count") - col("discount")) / total,
        "backoff": F.sum("discount").over(window) / total,
    }
    return ngrams.withColumns(columns).drop("count", "discount")


def _compute_weights(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``weight`` and corpus ``frequency``, including the empty n-gram that matches every byte."""
    own = col("own")
    backoff = col("backoff")
    p_lower = col("shorter")
    levels = [ngrams.where("n = 1").withColumn("shorter", lit(1 / N_SYMBOLS))]
    for n in range(2, order + 1):
        lower = levels[-1].select(
            "language",
            col("gram").alias("suffix"),
            (own + backoff * p_lower).alias("shorter"),
        )
        level = ngrams.where(col("n") == n).withColumn("suffix", _ngram_suffix(n - 1))
        levels.append(level.join(lower, ["language", "suffix"]))
    log_gain = log1p(own / (backoff * p_lower))
    terms = [
        level.select("language", "n", "gram", "frequency", log_gain.alias("weight"))
        for level in levels
    ]

    # Padding is a context but never an n-gram. Every text has one start and one end, so add its backoff weight to END.
    is_padding = col("context").bitwiseAND(0xFF) == BEGIN
    contexts = ngrams.groupBy("language", "n", "context").agg(
        log(F.max(backoff)).alias("weight")
    )
    ngram_cols = when(is_padding, 1).otherwise(col("n") - 1), when(
        is_padding, END
    ).otherwise(col("context"))
    terms.append(
        contexts.select("language", *ngram_cols, when(col("n") == 1, 1 << 62), "weight")
    )
    agg_exprs = F.max("frequency").alias("frequency"), F.sum("weight").cast(
        "float"
    ).alias("weight")
    return (
        reduce(DataFrame.union, terms).groupBy("language", "n", "gram").agg(*agg_exprs)
    )


def _with_keys(entries: DataFrame) -> DataFrame:
    @arrow_udf("long")
    def hash_grams(
        languages: pa.Array, lengths: pa.Array, ngrams: pa.Array
    ) -> pa.Array:
        return pa.array(
            _keys(
                *(
                    column.to_numpy().astype(np.uint64)
                    for column in (languages, lengths, ngrams)
                )
            )
        )

    return entries.withColumn("key", hash_grams("language", "n", "gram"))


def _build_sorted_shards(entries: DataFrame, head_entries: int) -> DataFrame:
    """Pack keys and weights into sorted shards. The head gets as many complete top frequency buckets as fit."""
    frequency_bucket = -floor(4 * log2("frequency"))
    n_entries, max_head_bucket = 0, -math.inf
    for bucket, count in sorted(entries.groupBy(frequency_bucket).count().collect()):
        n_entries += count
        max_head_bucket = bucket if n_entries <= head_entries else max_head_bucket

    flagged = entries.select("key", "weight", frequency_bucket <= max_head_bucket)
    shard = pmod("key", lit(n_entries // SHARD_ENTRIES + 1))
    sharded = flagged.toDF("key", "weight", "is_head").withColumn("shard", shard)
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", "is_head", "key"
    )
    return map_batches(
        ordered,
        _pack_shards,
        "shard long, is_head boolean, keys array<long>, weights array<float>",
    )


def _keys(languages: np.ndarray, n: np.ndarray | int, ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams of ``n`` bytes. The hashes are collision-free within a language."""
    return mix64(languages ^ mix64(ngrams | np.uint64(n) << _LENGTH_SHIFT)).view(
        np.int64
    )


def _pack_shards(batches: Batches) -> Iterator[Columns]:
    for rows, bounds in rebatch_by_group(batches, ["shard", "is_head"]):
        arrays = (
            Ragged(rows[name].to_numpy(), bounds).to_lists()
            for name in ("key", "weight")
        )
        yield rows["shard"].take(bounds[:-1]), rows["is_head"].take(
            bounds[:-1]
        ), *arrays


def _extract_ngrams(texts: pa.Array, order: int) -> Iterator[Ragged]:
    """Yield each text's n-grams, packed into the smallest integer dtype that fits. Very long texts are chunked."""
    data = Ragged.of_bytes(texts)
    dtype = np.min_scalar_type((1 << 8 * order) - 1)
    symbols = Ragged(np.minimum(data.values, END - 1), data.offsets).ending_in(END)
    padded = np.pad(symbols.values, (order - 1, 0))
    for start in range(0, len(symbols.values), 2 * SLICE_BYTES):
        stop = min(start + 2 * SLICE_BYTES, len(symbols.values))
        ngrams = padded[start:stop].astype(dtype)
        for step in range(1, order):
            ngrams <<= 8
            ngrams |= padded[start + step : stop + step]
        for prefix_len in range(1, order):
            pad_idx = symbols.offsets[:-1] + prefix_len - 1 - start
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]] |= (
                1 << 8 * order
            ) - (1 << 8 * prefix_len)
        yield Ragged(ngrams, np.clip(symbols.offsets - start, 0, len(ngrams)))


def _factorize_ngrams(ngrams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize``, but avoid hashing short n-grams by using a lookup table with one row per observed context."""
    if order > 3:
        return factorize(ngrams)
    contexts = np.right_shift(ngrams, 8, dtype=np.intp)
    is_context = np.zeros(1 << 16, bool)
    is_context[contexts] = True
    unique_contexts = np.flatnonzero(is_context)
    offsets = np.empty(1 << 16, np.intp)
    if len(unique_contexts) * N_SYMBOLS > 2 * len(ngrams):
        return factorize(ngrams)
    offsets[unique_contexts] = (
        np.arange(len(unique_contexts)) - unique_contexts
    ) * N_SYMBOLS
    slots = offsets.take(contexts)
    is_used = np.zeros(len(unique_contexts) * N_SYMBOLS, bool)
    slots += ngrams
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    codes = np.empty(len(is_used), np.intp)
    codes[used_slots] = np.arange(len(used_slots))
    return codes.take(slots), unique_contexts[used_slots >> 8] << 8 | used_slots & 0xFF


def _count(batches: Batches, order: int) -> Iterator[Columns]:
    """Count n-grams with map-side aggregation, flushing partial counts to bound memory use."""
    parts: list[pa.Table] = []

    def merge_counts() -> pa.Table:
        sums = (
            pa.concat_tables(parts)
            .group_by(["language", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.select(["language", "gram", "count_sum"]).rename_columns(
            ["language", "gram", "count"]
        )

    for language, rows in iter_language_slices(batches):
        for ngrams in _extract_ngrams(rows["text"], order):
            ngrams.values.sort()
            bounds = run_bounds(ngrams.values)
            gram = ngrams.values[bounds[:-1]].astype(np.int64)
            parts.append(
                pa.table(
                    {
                        "language": np.full(len(gram), language),
                        "gram": gram,
                        "count": np.diff(bounds),
                    }
                )
            )
            if sum(map(len, parts)) > _COMBINED_GRAMS:
                parts = [merge_counts()]
                if len(parts[0]) > _COMBINED_GRAMS // 2:
                    yield from (batch.columns for batch in parts.pop().to_batches())
    if parts:
        yield from (batch.columns for batch in merge_counts().to_batches())


def _score_batches(
    batches: Batches, order: int, head: Broadcast, also_pooled: bool
) -> Iterator[Columns]:
    """Yield score terms. Null-key rows sum a text's head weights over ``times`` symbols; others need a tail lookup."""
    for language, rows in iter_language_slices(batches):
        doc_ids = rows["doc_id"].to_numpy()
        for ngrams in _extract_ngrams(rows["text"], order):
            codes, uniques = _factorize_ngrams(ngrams.values, order)
            for is_pooled in (False, True)[: 1 + also_pooled]:
                model_language = language_to_uint64(
                    POOLED_LANGUAGE_KEY if is_pooled else language
                )
                lookup_result = _lookup_head_weights(
                    uniques.astype(np.uint64), model_language, order, *head.value
                )
                for columns in _emit_score_terms(
                    doc_ids, Ragged(codes, ngrams.offsets), *lookup_result
                ):
                    yield *columns, np.full(len(columns[0]), is_pooled)


def _emit_score_terms(
    doc_ids: np.ndarray, codes: Ragged, weights: np.ndarray, tail_keys: Ragged
) -> Iterator[Columns]:
    """Yield head weight sums and tail lookup rows. ``codes`` indexes both results of ``_lookup_head_weights``."""
    nonempty = np.flatnonzero(codes.lengths)
    sums = np.add.reduceat(weights.take(codes.values), codes.offsets[nonempty])
    yield doc_ids[nonempty], pa.nulls(len(nonempty)), codes.lengths[nonempty], sums

    if len(tail_keys.values):
        tail_idx = np.flatnonzero((tail_keys.lengths > 0).take(codes.values))
        doc_idx = np.searchsorted(codes.offsets, tail_idx, "right") - 1
        pairs, counts = np.unique(
            doc_idx * len(weights) + codes.values[tail_idx], return_counts=True
        )
        keys = tail_keys.take(pairs % len(weights))
        tail_doc_ids, counts = (
            np.repeat(column, keys.lengths)
            for column in (doc_ids[pairs // len(weights)], counts)
        )
        yield tail_doc_ids, keys.values, counts, pa.nulls(len(tail_doc_ids))


def _lookup_head_weights(
    ngrams: np.ndarray,
    language: np.uint64,
    order: int,
    head_keys: SortedHashes,
    weights: np.ndarray,
) -> tuple[np.ndarray, Ragged]:
    """For each n-gram, return the total weight of its suffixes found in the head and the keys of those not found."""
    sums = np.zeros(len(ngrams))
    suffix_keys = np.empty((len(ngrams), order + 1), np.int64)
    is_missing = np.empty(suffix_keys.shape, bool)
    codes = np.arange(len(ngrams))
    for n in range(order, -1, -1):
        suffix_mask = np.uint64((1 << 8 * n) - 1)
        suffix_codes, ngrams = pd.factorize(ngrams & suffix_mask)
        codes = suffix_codes[codes]
        lookup_keys = _keys(language, n, ngrams)
        head_idx = head_keys.places(lookup_keys.view(np.uint64))[codes]
        sums += weights[head_idx]
        suffix_keys[:, n], is_missing[:, n] = lookup_keys[codes], head_idx == len(
            head_keys
        )
    return sums, Ragged(
        suffix_keys[is_missing], lengths_to_offsets(is_missing.sum(axis=1))
    )
