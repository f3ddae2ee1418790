"""A per-language interpolated modified Kneser-Ney word trigram model for scoring its own training corpus.

To avoid memorizing the corpus, each trigram is counted once per duplicate family, and each word is predicted with
leave-one-out counts (Ney, Essen and Kneser 1995), using discounts estimated on the full corpus.

Weights are additive, as in ``kneser_ney``. The model is not pruned: a singleton n-gram has a leave-one-out weight of
exactly zero, so it contributes to all totals but needs no entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from pairloom.llm.batches import Batches, Columns, map_batches
from pairloom.llm.hash_sets import BloomFilter, SortedHashes
from pairloom.llm.hashing import mix64, factorize, sort_hashes
from pairloom.llm.kneser_ney import estimate_discounts, language_key
from pairloom.llm.packets import (
    PACKET_SCHEMA,
    Kind,
    PacketStore,
    Shard,
    split_by_language,
    buffer_records,
    concat_records,
    make_record_dtype,
    map_shards,
    assign_shards,
)
from pairloom.llm.ragged import Ragged
from pairloom.llm.staging import keep, keep_union, staging
from pairloom.llm.word_counts import (
    PAIRS,
    COUNT_OF_COUNTS,
    TRIGRAMS,
    WORDS,
    ShardingPlan,
    count_ngrams,
    joined_keys,
    iter_language_slices,
    language_to_uint64,
    add_boundary_markers,
    pair_keys,
)
from pairloom.llm.words import hash_words
from pairloom.operators.layout import broadcast_if_small
from pairloom.shipping import broadcast_object
from pairloom.sources.folders import scratch_folder

# Up to this many of the most frequent n-grams are broadcast, at 16 bytes each.
HEAD_ENTRIES = 1 << 20

WEIGHTS = Kind("weights", make_record_dtype(key="u8", weight="f4"))
# ``commonness`` is a log-frequency bucket that increases by four each time the frequency doubles.
_MODEL_ENTRIES = Kind(
    "entries", make_record_dtype(key="u8", weight="f4", commonness="i4")
)
_EVERYWHERE = 255
# Context and suffix statistics needed by higher-order n-grams, and the requests used to fetch them.
_CONTEXT_STATS_DTYPE = make_record_dtype(key="u8", total="f4", freed="f4", backoff="f4")
_SUFFIX_STATS_DTYPE = make_record_dtype(key="u8", full="f4", left_out="f4")
_NGRAM_STATS = {
    n: {
        "context": Kind(f"context{n}", _CONTEXT_STATS_DTYPE),
        "suffix": Kind(f"suffix{n}", _SUFFIX_STATS_DTYPE),
    }
    for n in (1, 2)
}
_STATS_REQUESTS = {
    role: Kind(f"{role}_wanted", make_record_dtype(key="u8", shard="u4"))
    for role in ("context", "suffix")
}

# Per text: the full-model weight sum, the unigram weight sum, and the baseline weight applied to every word.
_SCORE_FIELDS = ("wording", "vocabulary", "floor")
_SCORE_SUMS = Kind(
    "sums",
    make_record_dtype(
        doc_id="i8", n_symbols="i4", **dict.fromkeys(_SCORE_FIELDS, "f4")
    ),
)
_LOOKUPS = Kind("lookups", make_record_dtype(key="u8", doc_id="i8", score="u1"))
_PERPLEXITY_SCHEMA = "doc_id long, wording double, vocabulary double"


@dataclass(frozen=True)
class WordModel:
    """A trained model whose ``head`` broadcasts the hashes and weights of the most frequent n-grams.

    ``shards`` holds packets of the remaining hashes, sorted ascending, with their weights. ``known`` is a Bloom filter
    over both.
    """

    waves: ShardingPlan
    shards: DataFrame
    head: Broadcast
    known: Broadcast

    def close(self) -> None:
        """Destroy the broadcasts. Existing scores stay readable, but the model can no longer score texts."""
        self.head.destroy()
        self.known.destroy()


def train(
    texts: DataFrame,
    shared_families: DataFrame,
    waves: ShardingPlan = ShardingPlan(),
    head_entries: int = HEAD_ENTRIES,
) -> WordModel:
    """Count the trigrams of every ``text`` by ``lang``, and estimate the model.

    ``shared_families`` lists each ``family`` (see ``words.compute_family_hashes``) that has more than one text.
    """
    spark = texts.sparkSession
    n_tasks = waves.n_tasks(texts.sparkSession)
    with scratch_folder(spark, "word-grams") as folder, staging(
        spark, "discounts"
    ) as stage:
        store = PacketStore(spark, folder, n_tasks)
        count_ngrams(
            texts.select("text", language_key()).coalesce(n_tasks),
            shared_families,
            waves,
            store,
        )
        language_totals = broadcast_if_small(
            stage(_compute_language_totals(store.read(COUNT_OF_COUNTS)))
        )

        def store_weights(ngrams: DataFrame, n: int) -> None:
            store.add(
                map_shards(
                    ngrams.join(language_totals, "language"),
                    partial(_compute_ngram_weights, n=n, waves=waves),
                    n_tasks,
                )
            )

        store_weights(store.read(WORDS), 1)
        store.discard(WORDS)
        for n, kind in ((2, PAIRS), (3, TRIGRAMS)):
            stats = store.read(*_NGRAM_STATS[n - 1].values())
            for ngrams in _split_into_passes(
                store.read(kind), "shard", math.ceil(waves.n_waves / 4)
            ):
                requests = map_batches(
                    ngrams,
                    partial(_ask, kind=kind, n_shards=waves.n_shards),
                    PACKET_SCHEMA,
                )
                store_weights(
                    ngrams.union(
                        map_shards(
                            requests.union(stats),
                            partial(_serve_stats_requests, n=n - 1),
                            n_tasks,
                        )
                    ),
                    n,
                )
            store.discard(kind, *_NGRAM_STATS[n - 1].values())
        return _split_model(store.read(_MODEL_ENTRIES), waves, head_entries)


def log_perplexities(texts: DataFrame, model: WordModel) -> DataFrame:
    """Compute log perplexity in nats per word for each training ``doc_id``, counting the end marker as a word.

    ``wording`` uses the full model and ``vocabulary`` uses unigrams only. Texts are not shuffled: tasks sum the
    broadcast head weights locally and send only the remaining hashes that pass the Bloom filter to the shards.
    """
    spark, waves = texts.sparkSession, model.waves
    score = partial(
        _score_batches, head=model.head, known=model.known, n_shards=waves.n_shards
    )
    look_up = partial(_look_up_weights, n_shards=waves.n_shards)
    n_tasks = waves.n_tasks(spark)

    def score_pass(df: DataFrame) -> DataFrame:
        lookups = map_batches(df.coalesce(n_tasks), score, PACKET_SCHEMA)
        return map_shards(
            map_shards(lookups.union(model.shards), look_up, n_tasks),
            _compute_mean_scores,
            n_tasks,
            _PERPLEXITY_SCHEMA,
        )

    n_passes = math.ceil(0.75 * waves.n_waves)
    passes = _split_into_passes(
        texts.select("doc_id", "text", language_key()), "xxhash64(doc_id)", n_passes
    )
    return keep_union(spark, map(score_pass, passes), _PERPLEXITY_SCHEMA, "word-scores")


def _split_into_passes(
    df: DataFrame, key_expr: str, n_passes: int
) -> Iterator[DataFrame]:
    """Split ``df`` by ``key_expr`` modulo ``n_passes``.

    Later stages shuffle less data than counting, so they need fewer passes than counting needs waves.
    """
    return (
        df.where(f"pmod({key_expr}, {n_passes}) = {pass_index}")
        for pass_index in range(n_passes)
    )


def _rows(packets: DataFrame, kind: Kind, *fields: str) -> DataFrame:
    """Unpack packets into one row per record, with ``language`` and the given integer fields."""

    def unpack(batches: Batches) -> Iterator[Columns]:
        for language, batch in split_by_language(batches):
            records = kind.unpacked(batch).values
            yield np.full(len(records), language), *(
                records[name].astype(np.int64) for name in fields
            )

    return map_batches(
        packets, unpack, ", ".join(f"{name} long" for name in ("language", *fields))
    )


def _compute_language_totals(count_of_counts: DataFrame) -> DataFrame:
    """Compute each language's ``discounts`` by n-gram order and its empty-context statistics (``root``)."""
    counts = _rows(count_of_counts, COUNT_OF_COUNTS, *COUNT_OF_COUNTS.dtype.names)
    by_language = estimate_discounts(counts, col("times")).groupBy("language")
    discounts = by_language.agg(
        sort_array(collect_list(struct("n", "discounts")))["discounts"].alias(
            "discounts"
        )
    )
    root = expr(
        "struct(sum(total) AS total, sum(times) AS n_followers, "
        "sum(times) FILTER (WHERE count = 1) AS n_once, sum(times) FILTER (WHERE count = 2) AS n_twice) AS root"
    )
    return discounts.join(
        counts.where("n = 1").groupBy("language").agg(root), "language"
    )


def _ask(batches: Batches, kind: Kind, n_shards: int) -> Iterator[Columns]:
    """Emit requests for lower-order n-gram statistics, deduplicated by key and requesting shard."""
    for language, packets in split_by_language(batches):
        ngrams = kind.unpacked(packets)
        is_repeated = ngrams.values["frequency"] > 1
        shards = (
            packets["shard"].to_numpy().astype(np.uint32)[ngrams.owners()[is_repeated]]
        )
        for role, request_kind in _STATS_REQUESTS.items():
            requests = _deduplicate_requests(
                request_kind.of(key=ngrams.values[role][is_repeated], shard=shards)
            )
            yield request_kind.dealt(
                language, requests, assign_shards(requests["key"], n_shards)
            )


def _serve_stats_requests(shard: Shard, n: int) -> Iterator[Columns]:
    for role, kind in _NGRAM_STATS[n].items():
        requests = _deduplicate_requests(shard.records(_STATS_REQUESTS[role]))
        stats, is_found = _look_up_records(shard.records(kind), requests["key"])
        yield kind.dealt(
            shard.language, stats.compress(is_found), requests["shard"][is_found]
        )


def _deduplicate_requests(requests: np.ndarray) -> np.ndarray:
    return requests.compress(
        ~pd.Index(joined_keys(requests["key"], requests["shard"])).duplicated()
    )


def _look_up_records(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the record for each key (zero-filled if missing) and a mask of the keys that were found."""
    order, sorted_keys = sort_hashes(records["key"].copy())
    indices = np.append(order, len(order)).take(SortedHashes(sorted_keys).places(keys))
    return concat_records([records, np.zeros(1, records.dtype)]).take(
        indices
    ), indices < len(records)


def _compute_ngram_weights(
    shard: Shard, n: int, waves: ShardingPlan
) -> Iterator[Columns]:
    """Compute weights for a shard's n-grams of order ``n``, and the statistics needed by the next order."""
    discounts = np.array(shard.packets["discounts"][0].as_py())
    ngrams = shard.records((WORDS, PAIRS, TRIGRAMS)[n - 1])
    keys = (
        ngrams["suffix"]
        if n == 1
        else (pair_keys, joined_keys)[n - 2](ngrams["context"], ngrams["suffix"])
    )
    is_repeated = ngrams["frequency"] > 1
    weights = np.zeros(len(ngrams))
    if n == 1:
        root = WORDS.of(
            suffix=[language_to_uint64(shard.language)],
            **shard.packets["root"][0].as_py(),
        )
        uniform_prob = 1 / (root["n_followers"] + 1)
        context = _compute_context_stats(root, root["suffix"], discounts[0])
        suffix = {"full": uniform_prob, "left_out": uniform_prob}
    else:
        stats = (
            _look_up_records(shard.records(kind), ngrams[role])
            for role, kind in _NGRAM_STATS[n - 1].items()
        )
        (context, has_context), (suffix, has_suffix) = stats
        # A context or suffix is missing only when a fingerprint collision has merged two rare n-grams.
        is_repeated &= has_context & has_suffix
        context = context.compress(is_repeated)
        suffix = suffix.compress(is_repeated)

    counts = ngrams["count"][is_repeated].astype(np.int64)
    full_prob, leave_one_out_prob, weights[is_repeated] = _compute_probabilities(
        counts, context, suffix, discounts[n - 1]
    )
    frequency_buckets = 4 * np.log2(np.maximum(ngrams["frequency"], ngrams["total"]))
    # Store unigram-only weights under the same keys with the lowest bit flipped.
    entries = (
        [_MODEL_ENTRIES.of(key=keys ^ 1, weight=weights, commonness=frequency_buckets)]
        if n == 1
        else []
    )
    if n == 1 and assign_shards(root["suffix"], waves.n_shards) == shard.number:
        floor = np.log(context["backoff"] * uniform_prob)
        entries.append(
            _MODEL_ENTRIES.of(key=root["suffix"], weight=floor, commonness=_EVERYWHERE)
        )
    if n in _NGRAM_STATS:
        contexts = _compute_context_stats(ngrams, keys, discounts[n])
        kinds = _NGRAM_STATS[n]
        weights += np.log(contexts["backoff"], dtype=float)
        is_context_of_repeated = ngrams["total"] > (
            0 if n == 1 else ngrams["n_followers"]
        )
        yield shard.keep(kinds["context"], contexts.compress(is_context_of_repeated))
        suffixes = kinds["suffix"].of(
            key=keys[is_repeated], full=full_prob, left_out=leave_one_out_prob
        )
        yield shard.keep(
            kinds["suffix"],
            suffixes.compress((ngrams["frequency"] > ngrams["count"])[is_repeated]),
        )
    entries = concat_records(
        [
            *entries,
            _MODEL_ENTRIES.of(key=keys, weight=weights, commonness=frequency_buckets),
        ]
    )
    entries = entries.compress(entries["weight"] != 0)
    yield shard.keep(_MODEL_ENTRIES, entries.take(np.argsort(entries["key"])))


def _compute_context_stats(
    ngrams: np.ndarray, keys: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Compute each context's discounted mass (``freed``) and its ``backoff`` weight for lower orders."""
    (d1, d2, d3_plus), total, n_once, n_twice = (
        discounts,
        ngrams["total"],
        ngrams["n_once"],
        ngrams["n_twice"],
    )
    discounted_mass = (
        n_once * d1
        + n_twice * d2
        + (ngrams["n_followers"] - n_once - n_twice) * d3_plus
    )
    backoff = np.where(n_once > 0, discounted_mass - d1, discounted_mass) / np.maximum(
        total - (n_once > 0), 1
    )
    return _NGRAM_STATS[1]["context"].of(
        key=keys,
        total=total,
        freed=discounted_mass,
        backoff=np.where(total > 1, backoff, 1),
    )


def _compute_probabilities(
    counts: np.ndarray, context: np.ndarray, suffix: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's full probability, its leave-one-out probability, and the latter's log ratio to backoff.

    The suffix loses a count only when the n-gram's last count is left out.
    """
    discount, leave_one_out_discount = (
        np.append(0, discounts)[np.minimum(count, 3)] for count in (counts, counts - 1)
    )
    total = np.maximum(context["total"], counts)
    discounted_mass = np.maximum(context["freed"], discount)
    full_prob = (counts - discount + discounted_mass * suffix["full"]) / total
    seen_prob = (
        counts
        - 1
        - leave_one_out_discount
        + (discounted_mass - discount + leave_one_out_discount) * suffix["full"]
    ) / np.maximum(total - 1, 1)
    backoff_prob = context["backoff"].astype(float) * suffix["left_out"]
    leave_one_out_prob = np.where(counts > 1, seen_prob, backoff_prob)
    return full_prob, leave_one_out_prob, np.log(leave_one_out_prob / backoff_prob)


def _split_model(
    entries: DataFrame, waves: ShardingPlan, head_entries: int
) -> WordModel:
    """Split the entries into a broadcast head and a sharded tail.

    The head takes whole frequency buckets, most frequent first, up to ``head_entries``. Its weights end with a zero
    sentinel for missing hashes.
    """

    def count_bucket_entries(batches: Batches) -> Iterator[Columns]:
        for packets in batches:
            sizes = np.bincount(_MODEL_ENTRIES.unpacked(packets).values["commonness"])
            yield np.arange(len(sizes)), sizes

    bucket_sizes = (
        map_batches(entries, count_bucket_entries, "commonness int, size long")
        .groupBy("commonness")
        .sum("size")
    )
    min_head_bucket, n_entries = _EVERYWHERE + 1, 0
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        n_entries += size
        min_head_bucket = bucket if n_entries <= head_entries else min_head_bucket

    def select_weights(batches: Batches, in_head: bool) -> Iterator[Columns]:
        for packets in batches:
            records = _MODEL_ENTRIES.unpacked(packets)
            indices = np.flatnonzero(
                (records.values["commonness"] >= min_head_bucket) == in_head
            )
            weights = WEIGHTS.of(
                **{name: records.values[name][indices] for name in WEIGHTS.dtype.names}
            )
            data = Ragged(
                weights, np.searchsorted(indices, records.offsets)
            ).to_binary()
            yield packets["language"], packets["shard"], data, pa.repeat(
                WEIGHTS.name, len(data)
            )

    head_df, tail_df = (
        map_batches(entries, partial(select_weights, in_head=in_head), PACKET_SCHEMA)
        for in_head in (True, False)
    )
    head = Ragged.of_bytes(
        head_df.select("data").toArrow()["data"].combine_chunks(), WEIGHTS.dtype
    ).values
    head = head.take(np.argsort(head["key"]))
    shards = keep(tail_df, "word-model")
    head_broadcast = broadcast_object(
        (SortedHashes(head["key"]), np.append(head["weight"], np.float32(0)))
    )
    del head
    key_filter = BloomFilter(
        entries, lambda packets: _MODEL_ENTRIES.unpacked(packets).values["key"]
    )
    return WordModel(waves, shards, head_broadcast, broadcast_object(key_filter))


def _score_batches(
    batches: Batches, head: Broadcast, known: Broadcast, n_shards: int
) -> Iterator[Columns]:
    (head_keys, head_weights), pending_sums = head.value, []

    def probe_head(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's head weight and a mask of the keys that need a shard lookup instead."""
        weights = np.zeros(len(keys))
        needs_lookup = known.value.may_hold(keys)
        candidates = np.flatnonzero(needs_lookup)
        head_indices = head_keys.places(keys.take(candidates))
        weights[candidates], needs_lookup[candidates] = head_weights.take(
            head_indices
        ), head_indices == len(head_keys)
        return weights, needs_lookup

    def score_and_build_lookups(language: int, batch: pa.RecordBatch) -> np.ndarray:
        words = add_boundary_markers(hash_words(batch["text"]), language)
        doc_ids = batch["doc_id"].to_numpy()
        lookups = []
        sums = _SCORE_SUMS.of(doc_id=doc_ids, n_symbols=words.lengths - 2)
        for name, keys, key_indices, starts in _build_lookup_keys(
            words.values, words.offsets[:-1], language
        ):
            weights, needs_lookup = (column[key_indices] for column in probe_head(keys))
            sums[name] += np.add.reduceat(weights, starts)
            lookup_indices = np.flatnonzero(needs_lookup)
            lookup_doc_ids = np.repeat(
                doc_ids,
                np.diff(
                    np.searchsorted(lookup_indices, starts), append=len(lookup_indices)
                ),
            )
            lookups.append(
                _LOOKUPS.of(
                    key=keys[key_indices][lookup_indices],
                    doc_id=lookup_doc_ids,
                    score=_SCORE_FIELDS.index(name),
                )
            )
        pending_sums.append(_partition_sums_by_doc(language, sums, n_shards))
        return concat_records(lookups)

    slices = iter_language_slices(batches)
    for language, lookups in buffer_records(
        (language, score_and_build_lookups(language, batch))
        for language, batch in slices
    ):
        yield _LOOKUPS.dealt(language, lookups, assign_shards(lookups["key"], n_shards))
        while pending_sums:
            yield pending_sums.pop()


def _build_lookup_keys(
    words: np.ndarray, starts: np.ndarray, language: int
) -> list[tuple[str, np.ndarray, np.ndarray | slice, np.ndarray]]:
    """Return tuples of score field, keys, key indices in text order, and each text's offset into those indices.

    Unigram keys are deduplicated because they repeat often. N-grams spanning two texts are never in the model.
    """
    bigram_keys, (unigram_indices, unigram_keys) = pair_keys(
        words[:-1], words[1:]
    ), factorize(np.delete(words, starts))
    unigram_starts = starts - np.arange(len(starts))
    all_indices = slice(None)
    return [
        ("wording", unigram_keys, unigram_indices, unigram_starts),
        ("vocabulary", unigram_keys ^ 1, unigram_indices, unigram_starts),
        ("wording", bigram_keys, all_indices, starts),
        (
            "wording",
            joined_keys(bigram_keys[:-1], bigram_keys[1:]),
            all_indices,
            starts,
        ),
        (
            "floor",
            np.full(len(starts), language_to_uint64(language)),
            all_indices,
            np.arange(len(starts)),
        ),
    ]


def _partition_sums_by_doc(language: int, sums: np.ndarray, n_shards: int) -> Columns:
    return _SCORE_SUMS.dealt(
        language, sums, assign_shards(mix64(sums["doc_id"].astype(np.uint64)), n_shards)
    )


def _look_up_weights(shard: Shard, n_shards: int) -> Iterator[Columns]:
    lookups = shard.records(_LOOKUPS)
    weights = _look_up_records(shard.records(WEIGHTS), lookups["key"].copy())[0][
        "weight"
    ]
    doc_indices, doc_ids = pd.factorize(lookups["doc_id"])
    weight_sums = np.bincount(
        lookups["score"] * np.int64(len(doc_ids)) + doc_indices,
        weights,
        len(_SCORE_FIELDS) * len(doc_ids),
    )
    sums = _SCORE_SUMS.of(
        doc_id=doc_ids,
        **dict(
            zip(_SCORE_FIELDS, weight_sums.reshape(len(_SCORE_FIELDS), len(doc_ids)))
        ),
    )
    yield from (
        _partition_sums_by_doc(shard.language, sums, n_shards),
        shard.keep(_SCORE_SUMS),
    )


def _compute_mean_scores(shard: Shard) -> Iterator[Columns]:
    partial_sums = shard.records(_SCORE_SUMS)
    doc_indices, doc_ids = pd.factorize(partial_sums["doc_id"])
    n_symbols, *weights, floor = (
        np.bincount(doc_indices, partial_sums[name])
        for name in ("n_symbols", *_SCORE_FIELDS)
    )
    yield doc_ids, *(-weight / n_symbols - floor for weight in weights)
