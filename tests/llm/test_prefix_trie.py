"""Test the conversation prefix trie against a reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, split

from pairloom.llm import jobs
from pairloom.llm.prefix_trie import build_trie
from pairloom.llm.sparse_table import SparseTable
from pairloom.streaming.arrivals import default_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, load

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows):
    """Map each non-null conversation ID to an ordered tuple of (role, text) turns."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def build_trie_nodes(conversations, size_fn=len):
    members = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for prefix in sorted(members, key=len, reverse=True):
        member_ids, child_totals = members[prefix], [
            totals[child] for child in children[prefix]
        ]
        savings = (len(member_ids) - 1) * (
            size_fn(prefix[-1][1]) if prefix else 0
        ) + sum(savings for _, savings in child_totals)
        totals[prefix] = sum(n_leaves for n_leaves, _ in child_totals) or 1, savings
        children[prefix[:-1]].append(prefix)
        terminal_ids_hash = hashlib.sha256(
            ",".join(
                str(conv_id)
                for conv_id in member_ids
                if conversations[conv_id] == prefix
            ).encode()
        )
        parent_id = members[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                member_ids[0],
                len(prefix),
                parent_id,
                len(member_ids),
                len(child_totals),
                *totals[prefix],
                terminal_ids_hash.hexdigest(),
            )
        )
    return rows


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_queries_match_brute_force(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values))
    thresholds = np.full(len(values), threshold)
    starts, ends = np.triu_indices(len(values))
    assert table.minimum(starts, ends).tolist() == [
        min(values[start : end + 1]) for start, end in zip(starts, ends)
    ]
    for step, limits in ((1, len(values) - positions), (-1, positions + 1)):
        expected = [
            len(list(takewhile(lambda value: value >= threshold, values[i::step])))
            for i in positions
        ]
        assert table.reach(positions, step, thresholds, limits).tolist() == expected


@pytest.mark.parametrize(
    "bounds", [{}, {"block_conversations": 7, "band_turns": 3, "long_turns": 6}]
)
def test_trie_matches_reference_with_skewed_prefixes_and_edge_cases(spark, bounds):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("usera", "")]
    paths = [
        rng.choices(choices, [8, 3, 1, 1], k=rng.randrange(1, 9)) for _ in range(300)
    ]
    paths += [choices[:2]] * 150 + [
        [choices[0]] * length for length in (255, 256, 300, 300, 600)
    ]
    paths += [
        [(None, text), ("", text)]
        for text in [*EDGE_CASE_TEXTS, generate_text(0, 50_000)] * 2
    ]
    conv_ids = rng.sample(range(-50, 2000), len(paths))
    rows = [
        (conv_id, 10 * n - 5, *turn)
        for conv_id, path in zip(conv_ids, paths)
        for n, turn in enumerate(path)
    ]
    rows += [
        (5000, 1, "user", "bb"),
        (5000, None, "user", "a"),
        *[(5000, 1, "user", "a")] * 2,
        (None, 0, "user", "a"),
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    extra_ids_df = spark.range(4999, 5003).toDF("conv_id")
    conversations = dict.fromkeys(range(4999, 5003), ()) | group_conversations(rows)

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        trie = build_trie(turns_df, extra_ids_df, **bounds)

    assert_same_rows(
        trie.nodes.drop("first_rank", "last_rank"), build_trie_nodes(conversations)
    )
    member_ids = [
        conv_id
        for conv_id, turns in conversations.items()
        if turns[:4] == (choices[0],) * 4
    ]
    assert_same_rows(trie.members(min(member_ids), 4), list(zip(member_ids)))
    with pytest.raises(KeyError):
        trie.members(max(member_ids), 4)


def test_supports_custom_turn_size_expression(spark):
    rows = [
        (conv_id, turn, "user", "one two")
        for conv_id in range(3)
        for turn in range(conv_id + 1)
    ]
    nodes_df = build_trie(
        spark.createDataFrame(rows, TURN_SCHEMA).coalesce(1),
        size=size(split("text", " ")),
    ).nodes
    assert_same_rows(
        nodes_df.drop("first_rank", "last_rank"),
        build_trie_nodes(group_conversations(rows), lambda text: len(text.split())),
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_trie(spark.createDataFrame([], TURN_SCHEMA).limit(0)).nodes.count() == 0
    )


def test_shared_prefixes_job_covers_all_conversations(spark, sample_dir):
    expected = build_trie_nodes(
        group_conversations(
            tuple(row.values()) for row in load(sample_dir, "conversations")
        )
    )
    assert_same_rows(
        jobs.find_shared_prefixes(spark, sample_dir).drop("first_rank", "last_rank"),
        expected,
    )
