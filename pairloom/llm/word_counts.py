"""Count word trigrams in a corpus, once per duplicate family, with low disk usage.

Each bigram occurrence is shuffled to the bigram's shard with fingerprints of the preceding and following words. The
shard then has every statistic Kneser-Ney smoothing needs for that bigram, both as a trigram suffix and as a trigram
context. Bigrams can therefore be counted in waves, with each wave's shuffle data released before the next starts.
Singleton n-grams contribute to all totals within their wave and do not need to be stored.

To avoid skew, hot bigrams are partitioned by the full trigram instead, and their partial counts are summed.

Words are 64-bit hashes and fingerprints have 31 bits. Two words collide only if they are neighbours of the same word
and have the same fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from pairloom.llm.batches import Batches, Columns, map_batches, slice_text_batches
from pairloom.llm.hash_sets import BloomFilter, SortedHashes
from pairloom.llm.hashing import BASE, mix64, factorize, find_duplicate_hashes
from pairloom.llm.packets import (
    PACKET_SCHEMA,
    Kind,
    PacketStore,
    Shard,
    split_by_language,
    group_hashes,
    buffer_records,
    concat_records,
    make_record_dtype,
    map_shards,
    assign_shards,
    sum_by_key,
)
from pairloom.llm.ragged import Ragged, run_bounds
from pairloom.llm.words import compute_family_hashes, hash_words
from pairloom.shipping import broadcast_object

# Sentinels used in place of word hashes to pad the start of a text and mark its end.
BEGIN, END = 2, 4
# Maximum number of bigrams split across shards. At 100 TB of text, the next most frequent has about 2M records.
MAX_HOT_BIGRAMS = 1 << 20

# Each n-gram has a ``count`` (distinct families for trigrams, otherwise distinct preceding words) and a ``frequency``.
# The other fields describe the n-grams that have it as their context. A unigram is a suffix with no context. float32
# is exact up to 16 million and keeps seven significant digits above that.
COUNT_FIELDS = ("count", "frequency", "total", "n_followers", "n_once", "n_twice")
_NGRAM_DTYPE = make_record_dtype(
    context="u8", suffix="u8", **dict.fromkeys(COUNT_FIELDS, "f4")
)
WORDS = Kind("words", _NGRAM_DTYPE)
PAIRS = Kind("pairs", _NGRAM_DTYPE)
TRIGRAMS = Kind("trigrams", _NGRAM_DTYPE)
# Per order ``n`` and ``count`` (5 means 5 or more): the number of n-grams (``times``) and their count sum (``total``).
COUNT_OF_COUNTS = Kind(
    "tallies", make_record_dtype(n="i8", count="i8", times="i8", total="i8")
)

_WORD_PARTS = Kind("word_parts", _NGRAM_DTYPE)
_PAIR_PARTS = Kind("pair_parts", _NGRAM_DTYPE)
# Neighbour 0 means missing or already counted. Family 0 means the text has no duplicates.
_OCCURRENCE_FIELDS = {"first": "u8", "last": "u8", "before": "u4", "after": "u4"}
_REGULAR_OCCURRENCES = Kind(
    "ordinary", make_record_dtype(**_OCCURRENCE_FIELDS, family="u8")
)
_HOT_OCCURRENCES = Kind(
    "crowded", make_record_dtype(**_OCCURRENCE_FIELDS, family="u8", times="i8")
)
# Compact shuffle format for the common case: a regular bigram in a text with no duplicates.
_PLAIN_OCCURRENCES = Kind("plain", make_record_dtype(**_OCCURRENCE_FIELDS))
_NEIGHBOUR_FIELDS = ("before", "after")
# Sample enough texts to expect this many occurrences of a hot bigram.
_HOT_BIGRAM_SAMPLE_HITS = 64


@dataclass(frozen=True)
class ShardingPlan:
    """Splits the work into ``n_waves`` waves of ``n_shards`` shards each. Does not affect results."""

    n_waves: int = 1
    n_shards: int = 1
    shard_words: int = 1 << 18

    @classmethod
    def for_corpus(
        cls, n_words: int, max_waves: int = 8, min_shards: int = 32
    ) -> ShardingPlan:
        """Size a plan for a corpus. Waves rescan the corpus, so add one only once each has ``min_shards`` shards."""
        n_shards = math.ceil(max(n_words, 1) / cls.shard_words)
        n_waves = min(math.ceil(n_shards / min_shards), max_waves)
        return cls(n_waves, math.ceil(n_shards / n_waves))

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the task count, targeting four shards per task unless that would leave cores idle."""
        return max(
            math.ceil(self.n_shards / 4),
            min(self.n_shards, spark.sparkContext.defaultParallelism),
        )

    def holds(self, wave: int, buckets: np.ndarray) -> np.ndarray:
        """Return a mask of the 16-bit hash buckets assigned to ``wave``.

        Each wave is 10% smaller than the previous one, since earlier counts already take up disk space.
        """
        bounds = np.append(0, np.cumsum(0.9 ** np.arange(self.n_waves)))
        start, end = (
            (bounds[wave : wave + 2] / bounds[-1] * (1 << 16)).astype(int).tolist()
        )
        return (buckets >= start) & (buckets <= end - 1)


def count_ngrams(
    texts: DataFrame,
    shared_families: DataFrame,
    waves: ShardingPlan,
    store: PacketStore,
) -> None:
    """Store the repeated ``WORDS``, ``PAIRS`` and ``TRIGRAMS``, and the full ``COUNT_OF_COUNTS``, per ``language``.

    ``shared_families`` lists each ``family`` that has more than one ``text``.
    """
    family_filter = broadcast_object(
        BloomFilter(
            shared_families.select("family"),
            lambda batch: batch[0].to_numpy().view("u8"),
        )
    )
    counter = _NgramCounter(
        waves, family_filter, broadcast_object(_estimate_hot_bigrams(texts, waves))
    )
    n_shards, n_tasks = waves.n_shards, store.n_tasks
    for wave in range(waves.n_waves):
        occurrences = map_batches(
            texts, partial(counter.send_occurrences, wave=wave), PACKET_SCHEMA
        )
        shard_counts = map_shards(
            occurrences, partial(_count_shard, n_shards=n_shards), n_tasks
        )
        store.add(
            map_shards(
                shard_counts, partial(_aggregate_wave, n_shards=n_shards), n_tasks
            )
        )
    counter.shared_families.destroy()
    counter.crowded_pairs.destroy()
    hot_counts = map_shards(
        store.read(_PAIR_PARTS), partial(_aggregate_bigrams, n_shards=n_shards), n_tasks
    )
    store.add(
        map_shards(
            store.read(_WORD_PARTS).union(hot_counts), _aggregate_unigrams, n_tasks
        )
    )
    store.discard(_PAIR_PARTS, _WORD_PARTS)


def iter_language_slices(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by language and yield each ``slice_text_batches`` slice with its language."""
    return (
        (language, batch_slice)
        for language, batch in split_by_language(batches)
        for batch_slice in slice_text_batches([batch])
    )


def add_boundary_markers(words: Ragged, language: int) -> Ragged:
    """Wrap each text's word hashes in boundary markers and XOR all values with the language key."""
    positions = np.column_stack(
        [words.offsets[:-1], words.offsets[:-1], words.offsets[1:]]
    ).ravel()
    values = np.insert(
        words.values, positions, np.tile([BEGIN, BEGIN, END], len(words))
    )
    return Ragged(
        values ^ language_to_uint64(language),
        words.offsets + 3 * np.arange(len(words) + 1),
    )


def language_to_uint64(language: int) -> np.uint64:
    return np.int64(language).view(np.uint64)


def pair_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Compute bigram keys. ``first`` may hold either word hashes or their fingerprints."""
    return joined_keys(_compute_fingerprints(first).astype(np.uint64), last)


def joined_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    return mix64(context * np.uint64(BASE) + suffix)


def _compute_fingerprints(words: np.ndarray) -> np.ndarray:
    return words.astype(np.uint32) | 1


def _estimate_hot_bigrams(texts: DataFrame, waves: ShardingPlan) -> SortedHashes:
    """Estimate from a sample which bigrams exceed a quarter of a shard. This only affects partitioning."""

    def count_bigrams(batches: Batches) -> Iterator[Columns]:
        for language, batch in iter_language_slices(batches):
            words = add_boundary_markers(hash_words(batch["text"]), language).values
            yield np.unique(
                pair_keys(words[:-1], words[1:]).view(np.int64), return_counts=True
            )

    threshold = waves.shard_words / 4
    fraction = min(_HOT_BIGRAM_SAMPLE_HITS / threshold, 1.0)
    sample_counts = (
        map_batches(
            texts.sample(fraction, seed=0), count_bigrams, "key long, times long"
        )
        .groupBy("key")
        .sum("times")
    )
    hot_bigrams = sample_counts.toDF("key", "times").where(
        col("times") > fraction * threshold
    )
    keys = hot_bigrams.orderBy(desc("times")).limit(MAX_HOT_BIGRAMS).toArrow()["key"]
    return SortedHashes(np.sort(keys.to_numpy().view(np.uint64)))


@dataclass(frozen=True)
class _NgramCounter:
    waves: ShardingPlan
    shared_families: Broadcast
    crowded_pairs: Broadcast

    def send_occurrences(self, batches: Batches, wave: int) -> Iterator[Columns]:
        slices = iter_language_slices(batches)
        occurrences = (
            (language, self._occurrences(batch["text"], language, wave))
            for language, batch in slices
        )
        hot_bigrams = self.crowded_pairs.value
        n_shards = self.waves.n_shards
        for language, records in buffer_records(occurrences):
            keys = pair_keys(records["first"], records["last"])
            is_hot = hot_bigrams.places(keys) < len(hot_bigrams)
            shards = assign_shards(keys, n_shards)
            has_family = records["family"] > 0
            for kind, mask in (
                (_PLAIN_OCCURRENCES, ~is_hot & ~has_family),
                (_REGULAR_OCCURRENCES, ~is_hot & has_family),
            ):
                yield kind.dealt(
                    language, _cast_records(records.compress(mask), kind), shards[mask]
                )
            one_sided = [
                records.compress(is_hot & (records[side] > 0))
                for side in _NEIGHBOUR_FIELDS
            ]
            one_sided[0]["after"] = one_sided[1]["before"] = 0
            trigrams, keys = _aggregate_occurrences(
                _cast_records(concat_records(one_sided), _HOT_OCCURRENCES, times=1)
            )
            yield _HOT_OCCURRENCES.dealt(
                language, trigrams, assign_shards(keys, n_shards)
            )

    def _occurrences(self, texts: pa.Array, language: int, wave: int) -> np.ndarray:
        word_hashes = hash_words(texts)
        words = add_boundary_markers(word_hashes, language)
        family_hashes = compute_family_hashes(word_hashes)
        values, (begin, end) = words.values, np.array(
            [BEGIN, END], np.uint64
        ) ^ language_to_uint64(language)
        low_bits = values.astype(np.uint16) | 1
        in_wave = self.waves.holds(wave, low_bits[:-1] * low_bits[1:])
        positions = np.flatnonzero(in_wave & (values[:-1] != end))
        before = values.take(positions - 1)
        after = values.take(positions + 2, mode="wrap")
        # Family hashes are odd. Texts with no duplicates get a temporary even ID for deduplication within the text.
        group_ids = np.where(
            self.shared_families.value.may_hold(family_hashes),
            family_hashes,
            2 * np.arange(len(words), dtype="u8"),
        )
        records = _REGULAR_OCCURRENCES.of(
            first=values.take(positions),
            last=values.take(positions + 1),
            before=_compute_fingerprints(before) * (before != end),
            after=_compute_fingerprints(after) * (after != begin),
            family=np.repeat(
                group_ids, np.diff(np.searchsorted(positions, words.offsets))
            ),
        )
        _mask_duplicate_neighbours(records)
        records["family"] *= records["family"] & 1
        return records.compress((records["before"] | records["after"]) > 0)


def _cast_records(records: np.ndarray, kind: Kind, **extra_fields: int) -> np.ndarray:
    return kind.of(
        **{
            name: records[name]
            for name in kind.dtype.names
            if name in records.dtype.names
        },
        **extra_fields,
    )


def _mask_duplicate_neighbours(records: np.ndarray) -> None:
    """Zero out duplicate neighbours in place, keeping one occurrence of each per bigram, family and side."""
    group_keys = joined_keys(
        pair_keys(records["first"], records["last"]), records["family"]
    )
    is_repeated = np.zeros(len(records), bool)
    is_repeated[np.concatenate(find_duplicate_hashes(group_keys))] = True
    candidates = np.flatnonzero(is_repeated)
    for side in _NEIGHBOUR_FIELDS:
        _, duplicates = find_duplicate_hashes(
            group_keys[candidates] + records[side][candidates] * np.uint64(BASE)
        )
        records[side][candidates[duplicates]] = 0


def _aggregate_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum identical single-neighbour occurrences, counting those from the same family once."""
    neighbours = occurrences["before"].astype(np.uint64) << 32 | occurrences["after"]
    trigram_keys = joined_keys(
        pair_keys(occurrences["first"], occurrences["last"]), neighbours
    )
    totals, keys = sum_by_key(
        occurrences, joined_keys(trigram_keys, occurrences["family"]), ["times"]
    )
    totals["times"][totals["family"] > 0] = 1
    return totals, keys


def _count_shard(shard: Shard, n_shards: int) -> Iterator[Columns]:
    """Finalize regular bigram counts. Deduplicate hot occurrences by family and repartition them by trigram."""
    family_records = (
        shard.records(_REGULAR_OCCURRENCES)
        .view(np.uint8)
        .copy()
        .view(_REGULAR_OCCURRENCES.dtype)
    )
    _mask_duplicate_neighbours(family_records)
    regular_records = concat_records(
        [
            shard.records(_PLAIN_OCCURRENCES),
            _cast_records(family_records, _PLAIN_OCCURRENCES),
        ]
    )
    bigrams, trigram_packets = _count_neighbours(shard, regular_records, n_shards)
    yield from (*trigram_packets, *_finalize_bigrams(shard, bigrams, n_shards))

    hot_records, _ = _aggregate_occurrences(shard.records(_HOT_OCCURRENCES))
    hot_records["family"] = 0
    hot_records, keys = _aggregate_occurrences(hot_records)
    yield _HOT_OCCURRENCES.dealt(
        shard.language, hot_records, assign_shards(keys, n_shards)
    )


def _aggregate_wave(shard: Shard, n_shards: int) -> Iterator[Columns]:
    """Finalize the trigram counts of hot bigrams and sum the wave's partial unigram counts."""
    bigrams, trigram_packets = _count_neighbours(
        shard, shard.records(_HOT_OCCURRENCES), n_shards
    )
    yield _PAIR_PARTS.dealt(
        shard.language,
        bigrams,
        assign_shards(pair_keys(bigrams["context"], bigrams["suffix"]), n_shards),
    )
    yield from (*trigram_packets, *map(shard.keep, (TRIGRAMS, PAIRS, COUNT_OF_COUNTS)))
    yield shard.keep(_WORD_PARTS, _sum_unigram_counts(shard))


def _aggregate_bigrams(shard: Shard, n_shards: int) -> Iterator[Columns]:
    partial_counts = shard.records(_PAIR_PARTS)
    return _finalize_bigrams(
        shard,
        sum_by_key(
            partial_counts,
            pair_keys(partial_counts["context"], partial_counts["suffix"]),
            COUNT_FIELDS,
        )[0],
        n_shards,
    )


def _aggregate_unigrams(shard: Shard) -> Iterator[Columns]:
    unigrams = _sum_unigram_counts(shard)
    yield from (
        _store_count_of_counts(shard, 1, unigrams["count"]),
        shard.keep(PAIRS),
        shard.keep(COUNT_OF_COUNTS),
    )
    # BEGIN never ends an n-gram, so its frequency is zero, but it is still needed as a context.
    yield shard.keep(
        WORDS, unigrams.compress((unigrams["frequency"] != 1) | (unigrams["total"] > 1))
    )


def _sum_unigram_counts(shard: Shard) -> np.ndarray:
    partial_counts = shard.records(_WORD_PARTS)
    return sum_by_key(partial_counts, partial_counts["suffix"], COUNT_FIELDS)[0]


def _count_neighbours(
    shard: Shard, records: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[Columns]]:
    """Return bigram statistics for the occurrences, plus packets for the trigrams ending in those bigrams."""
    keys = pair_keys(records["first"], records["last"])
    group_ids, first_indices = group_hashes(keys)
    keys = keys[first_indices]
    bigrams = PAIRS.of(
        context=records["first"][first_indices], suffix=records["last"][first_indices]
    )

    def count_trigrams(side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = group_ids << 32 | records[side]
        has_neighbour = records[side] > 0
        if "times" in records.dtype.names:
            codes, inverse = np.unique(codes[has_neighbour], return_inverse=True)
            counts = np.bincount(inverse, records["times"][has_neighbour])
        else:
            codes, counts = np.unique(codes.compress(has_neighbour), return_counts=True)
        return codes >> 32, codes.astype(np.uint32), counts

    bigram_ids, _, counts = count_trigrams("after")
    _fill_group_sums(
        bigrams,
        bigram_ids,
        total=counts,
        n_followers=None,
        n_once=counts == 1,
        n_twice=counts == 2,
    )
    bigram_ids, before, counts = count_trigrams("before")
    _fill_group_sums(bigrams, bigram_ids, count=None, frequency=counts)

    count_of_counts = _store_count_of_counts(shard, 3, counts)
    repeated_indices = np.flatnonzero(counts > 1)
    bigram_ids, before, counts = (
        bigram_ids[repeated_indices],
        before[repeated_indices],
        counts[repeated_indices],
    )
    contexts = pair_keys(before, bigrams["context"][bigram_ids])
    repeated_trigrams = TRIGRAMS.of(
        context=contexts, suffix=keys[bigram_ids], count=counts, frequency=counts
    )
    shards = assign_shards(joined_keys(contexts, keys[bigram_ids]), n_shards)
    return bigrams, [
        count_of_counts,
        TRIGRAMS.dealt(shard.language, repeated_trigrams, shards),
    ]


def _finalize_bigrams(
    shard: Shard, bigrams: np.ndarray, n_shards: int
) -> Iterator[Columns]:
    """Given final bigram counts, emit the repeated bigrams, plus count-of-counts and partial unigram counts for all."""
    counts = bigrams["count"].copy()
    yield _store_count_of_counts(shard, 2, counts)
    yield shard.keep(
        PAIRS, bigrams.compress((bigrams["frequency"] > 1) | (bigrams["total"] > 1))
    )
    word_ids, keys = factorize(np.concatenate([bigrams["context"], bigrams["suffix"]]))
    unigrams = _WORD_PARTS.of(suffix=keys)
    _fill_group_sums(
        unigrams,
        word_ids[: len(bigrams)],
        total=counts,
        n_followers=counts > 0,
        n_once=counts == 1,
        n_twice=counts == 2,
    )
    _fill_group_sums(
        unigrams,
        word_ids[len(bigrams) :],
        count=counts > 0,
        frequency=bigrams["frequency"],
    )
    yield _WORD_PARTS.dealt(shard.language, unigrams, assign_shards(keys, n_shards))


def _fill_group_sums(
    ngrams: np.ndarray, group_ids: np.ndarray, **field_values: np.ndarray | None
) -> None:
    """Set each field to the per-group sum of its values, or to the group size if the values are None."""
    for name, values in field_values.items():
        ngrams[name] = np.bincount(group_ids, values, len(ngrams))


def _store_count_of_counts(shard: Shard, n: int, counts: np.ndarray) -> Columns:
    histogram = np.array(
        [
            *(np.count_nonzero(counts == count) for count in range(1, 5)),
            np.count_nonzero(counts > 4),
        ]
    )
    totals = histogram * np.arange(1, 6)
    totals[-1] = counts.sum(dtype=float) - totals[:-1].sum()
    return shard.keep(
        COUNT_OF_COUNTS,
        COUNT_OF_COUNTS.of(count=np.arange(1, 6), n=n, times=histogram, total=totals),
    )
