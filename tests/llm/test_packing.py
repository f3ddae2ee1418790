"""Test packing plans against lower bounds, and packed chunks against the reference tokenizer."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm import jobs
from pairloom.llm.configurations import pack_best_fit, knapsack_values, plan_packing
from pairloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from pairloom.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load


def assert_gapless(rows, capacity):
    """Assert that each sequence is contiguous and fits within ``capacity``, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(texts_by_id, capacity):
    for doc_id, ids in zip(
        texts_by_id, get_reference_token_ids(jobs.WORD_VOCABULARY, texts_by_id.values())
    ):
        ids = np.array([*ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_covers_length_histogram_exactly(counts):
    packed_counts = Counter()
    for pattern, n_sequences in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and n_sequences > 0
        for length in pattern:
            packed_counts[length] += n_sequences
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("seed", range(5))
def test_small_plans_are_within_one_sequence_of_optimal(seed):
    def count_sequences(ordered_lengths):
        count, remaining = 0, 0
        for length in ordered_lengths:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 20 - length)
            )
        return count

    lengths = np.random.default_rng(seed).integers(3, 15, 8).tolist()
    optimal_count = min(map(count_sequences, permutations(lengths)))
    assert (
        optimal_count
        <= plan_packing(np.bincount(lengths, minlength=21)).total()
        <= optimal_count + 1
    )


def test_knapsack_values():
    assert knapsack_values(
        np.array([-np.inf, -np.inf, 3, 5, -np.inf, 7, 9.5])
    ).tolist() == [0, 0, 3, 5, 6, 8, 10]


@pytest.mark.parametrize("hot_pieces", [0, 10_000])
def test_plan_approaches_lower_bound_and_outperforms_best_fit(hot_pieces):
    histogram = np.bincount(
        np.random.default_rng(0).integers(50, 115, 20_000), minlength=257
    )
    histogram[90] += hot_pieces
    lower_bound = histogram @ np.arange(257) / 256
    assert (
        plan_packing(histogram).total() < 1.005 * lower_bound
        and pack_best_fit(Counter(), histogram).total() > 1.04 * lower_bound
    )


@pytest.mark.parametrize("n_pieces", [1000, 20_000])
def test_lognormal_lengths_pack_within_one_sequence_of_lower_bound(n_pieces):
    lengths = np.random.default_rng(0).lognormal(5, 1.2, n_pieces).astype(int) % 512 + 1
    assert (
        plan_packing(np.bincount(lengths, minlength=513)).total()
        <= math.ceil(lengths.sum() / 512) + 1
    )


def test_packed_chunks_preserve_token_ids_and_assemble_into_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(60)),
        *["a hot text"] * 300,
        generate_text(1, 20_000),
    ]
    chunks_df = chunk_documents(
        make_documents_df(spark, texts), Encoder(jobs.WORD_VOCABULARY), 64, 0
    )

    packed_df = pack_pieces(
        with_conflicting_columns(
            chunks_df.selectExpr("*", "'old' AS offset", "0 AS rank")
        ),
        64,
    )

    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == list(
        expected_pieces(dict(enumerate(texts)), 64)
    )
    assert (
        assert_gapless(rows, 64) <= math.ceil(sum(row.length for row in rows) / 64) + 1
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_pack_pieces_rejects_oversized_and_null_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces have no length between 1 and 8"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )


def test_plan_sequences_packs_every_document(spark, tiny_dir):
    rows = jobs.plan_sequences(spark, tiny_dir).collect()
    expected = expected_pieces(
        {row["doc_id"]: row["text"] for row in load(tiny_dir, "documents")}, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk_fields, zlib.crc32(ids)) for *chunk_fields, ids in expected
    )
    assert (
        assert_gapless(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
