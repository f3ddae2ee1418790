"""Test the Jaccard similarity join, LSH forest and connected components against an all-pairs reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from pairloom.llm import jobs
from pairloom.llm.components import connected_components
from pairloom.llm.jaccard_join import JaccardJoin
from pairloom.llm.lsh_forest import LSHForest, find_candidate_edges
from pairloom.llm.ragged import Ragged
from pairloom.llm.staging import staging
from pairloom.llm.verification import CandidateVerifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, load


def find_similar_pairs(texts):
    words = [tuple((text or "").encode().split()) for text in texts]
    shingles = [
        {row[i : i + 5] for i in range(max(len(row) - 4, 1))} if row else set()
        for row in words
    ]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    similarities = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    }
    canonical_ids = [words.index(row) if row else i for i, row in enumerate(words)]
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }, canonical_ids


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def texts():
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 30_000)
    unique_words = [f"w{n}" for n in range(400)]
    return [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *(apply_random_edits(base_text, seed % 5, seed) for seed in range(80)),
        *(
            apply_random_edits(generate_text(seed, 150), n_edits, seed)
            for seed in range(2, 30)
            for n_edits in (0, seed % 6)
        ),
        *(" ".join(unique_words[start : start + 104]) for start in range(100, 200, 10)),
        *(" ".join(unique_words[:length]) for length in (19, 20, 24)),
        long_text,
        apply_random_edits(long_text, 300, 0),
    ]


def test_classes_and_link_counts_match_brute_force_across_many_tiles(spark, texts):
    pairs, canonical_ids = find_similar_pairs(texts)
    assert 0.8 in pairs.values()
    roots = find_component_roots(range(len(texts)), pairs)
    expected = [
        (i, roots[i], sum(i in pair for pair in pairs), canonical_ids[i])
        for i in range(len(texts))
    ]
    assert_same_rows(
        JaccardJoin(block_bytes=20_000).classes(make_documents_df(spark, texts)),
        expected,
    )


def test_links_connect_only_distinct_texts(spark, texts):
    pairs, canonical_ids = find_similar_pairs(texts)
    links_df, members_df = JaccardJoin(block_bytes=50_000).links(
        make_documents_df(spark, texts)
    )
    assert_same_rows(
        links_df,
        [
            (a, b, score)
            for (a, b), score in pairs.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )
    assert_same_rows(members_df, list(enumerate(canonical_ids)))


def test_large_near_duplicate_group_needs_no_tiles(spark):
    rows = [
        (0, seed, 2, apply_random_edits(generate_text(0, 200), 1, seed))
        for seed in range(300)
    ]
    candidates_df = spark.createDataFrame(
        rows, "neighbourhood long, doc_id long, n_copies long, text string"
    )
    edges_df = spark.range(1, 300).selectExpr("id AS doc_id", "0L AS leader")
    verifier = CandidateVerifier(threshold=0.8, shingle_words=5, block_bytes=20_000)
    with staging(spark, "test") as stage:
        assert verifier._tiles(
            stage(verifier._with_cores(candidates_df)), edges_df, stage
        ).isEmpty()
        assert_same_rows(
            verifier.link_counts(candidates_df, edges_df, stage),
            [(seed, 0, 598) for seed in range(300)],
        )


def test_verification_of_long_revision_chain_scales_linearly(spark):
    # Each text has 100 shingles, of which it shares 90 with the next one and 80 with the one after that.
    chain = [
        " ".join(f"w{n}" for n in range(10 * step, 10 * step + 104))
        for step in range(600)
    ]
    join = JaccardJoin(block_bytes=2000)
    with staging(spark, "test") as stage:
        _, candidates_df, edges_df = join._search(
            make_documents_df(spark, chain), stage
        )
        tiles_df = join._verifier._tiles(
            candidates_df.selectExpr("*", "false AS is_core"), edges_df, stage
        )
        n_blocks, n_tile_rows = tiles_df.selectExpr("max(high)", "count(*)").first()
        links_df = join._verifier.links(candidates_df, edges_df, stage)
        assert_same_rows(
            links_df, [(a, b, 90 / 110) for a, b in pairwise(range(len(chain)))]
        )
    assert n_blocks > 150 and n_tile_rows < 15 * len(chain)


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 94))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = Ragged.of_bytes(
        JaccardJoin()._sketch(pa.array(texts))[1], "u2"
    ).values.reshape(300, 2, -1)
    agreement = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[2]), rel=0.2
    )


def test_shared_boilerplate_produces_few_lsh_candidates(spark):
    texts = [
        f"{generate_text(0, 60)} {generate_text(seed, 50)}" for seed in range(1, 2000)
    ]
    signatures = (
        JaccardJoin()
        ._sketch(pa.array([*texts, f"{texts[0]} and a few more words"]))[1]
        .to_pylist()
    )
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "doc_id long, signature binary"
    )
    with staging(spark, "test") as stage:
        edges = find_candidate_edges(signatures_df, LSHForest(), 0.8, stage).collect()
    assert (len(texts), 0) in edges and len({doc_id for doc_id, _ in edges}) < len(
        texts
    ) / 8


def test_higher_recall_shortens_more_prefixes_and_unreachable_recall_raises():
    assert (
        LSHForest(recall=0.9).spare_nodes(0.8)
        > LSHForest(recall=0.9999).spare_nodes(0.8)
        > 0
    )
    with pytest.raises(ValueError, match="add trees"):
        LSHForest(n_trees=8).spare_nodes(0.5)
    assert [LSHForest().min_prefix(threshold) for threshold in (0.3, 0.7, 0.8, 1)] == [
        1,
        2,
        4,
        8,
    ]


def test_connected_components_of_chain_star_and_random_graphs_across_tasks(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(400)),
        *((2000, leaf) for leaf in range(1000, 1700)),
        (-5, -5),
    ]
    edges += [
        (rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)
    ]
    with staging(spark, "test") as stage:
        actual_df = connected_components(
            spark.createDataFrame(edges, "x long, y long"), stage, edges_per_task=150
        )
        assert_same_rows(
            actual_df,
            list(
                find_component_roots(
                    {node for edge in edges for node in edge}, edges
                ).items()
            ),
        )


def test_group_similar_documents_assigns_class_and_link_count_to_every_document(
    spark, tiny_dir
):
    doc_ids, doc_texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in load(tiny_dir, "documents"))
    )
    links, _ = find_similar_pairs(doc_texts)
    roots = find_component_roots(range(len(doc_ids)), links)
    expected = [
        (doc_id, doc_ids[roots[i]], sum(i in link for link in links))
        for i, doc_id in enumerate(doc_ids)
    ]
    assert_same_rows(
        jobs.group_similar_documents(spark, tiny_dir).select(
            "doc_id", "class_id", "n_links"
        ),
        expected,
    )
