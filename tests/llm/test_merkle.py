"""Test Merkle manifests against in-memory reference trees built level by level."""

import hashlib
import math
from fractions import Fraction
from functools import reduce

import pytest
from pyspark.sql.functions import col, expr

from pairloom.llm import jobs
from pairloom.llm.merkle import (
    DOCUMENT_FIELDS,
    AuditCertificate,
    MerkleTree,
    build_audit_report,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, load

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    values = (row[name] for name in DOCUMENT_FIELDS)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(leaf, proof):
    return reduce(
        lambda child_hash, step: sha256(step["left"], child_hash, step["right"]),
        proof,
        leaf,
    )


def build_merkle_tree(level, fanout):
    """Return the root hash and an inclusion proof for each leaf."""
    proofs, span = [[] for _ in level], 1
    while len(level) > 1:
        sibling_groups = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, slot = divmod(leaf_index // span, fanout)
            proof.append(
                {
                    "left": "".join(sibling_groups[parent][:slot]),
                    "right": "".join(sibling_groups[parent][slot + 1 :]),
                }
            )
        level, span = [sha256(*siblings) for siblings in sibling_groups], span * fanout
    return level[0], proofs


def manifest(rows, fanout=2):
    """Return the expected ``(leaf, subroot, root, proof)`` entries, keyed by document ID."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted((row["doc_id"], hash_leaf(row)) for row in rows if row["lang"] == lang)
        for lang in langs
    ]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return {
        doc_id: (leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(group, proofs)
    }


@pytest.mark.parametrize(("fanout", "tile_nodes"), [(2, 8), (3, 10)])
def test_manifest_matches_reference_across_group_sizes_and_tiers(
    spark, fanout, tile_nodes
):
    sizes = {
        None: 3,
        "": 1,
        "+": 2,
        "en": 83,
        "é": 8,
        "￿": 9,
        "😀": 1,
        "Z": 64,
        "a": 5,
        "b": 1,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, "-", generate_text(0, 20_000)]
    rows = [
        (n * 37 % 211 - 20, [None, "w"][n % 2], lang, n % 5 or None, texts[n % 12])
        for n, lang in enumerate(langs)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0], (None, *rows[0][1:])], DOCUMENT_SCHEMA)
    )

    actual_df = MerkleTree(fanout=fanout, tile_nodes=tile_nodes).manifest(df)

    expected = manifest([dict(zip(DOCUMENT_FIELDS, row)) for row in rows], fanout)
    assert_same_rows(
        actual_df, [(doc_id, *entry) for doc_id, entry in expected.items()]
    )


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    row = dict(zip(DOCUMENT_FIELDS, (1, None, None, None, None)))
    df = spark.createDataFrame([row], DOCUMENT_SCHEMA).coalesce(1)
    leaf = hash_leaf(row)
    assert_same_rows(
        build_audit_report(df, df),
        [(1, leaf, leaf, leaf, sha256(), leaf, True, "intact")],
    )
    assert MerkleTree().manifest(df.limit(0)).count() == 0


def test_all_levels_of_a_tier_share_one_shuffle(spark, capsys):
    nodes_df = spark.range(64).selectExpr(
        "string(id % 2) AS tree", "id AS name", "id AS position", "string(id) AS hash"
    )
    MerkleTree()._tier(
        nodes_df.withColumn("width", col("name") + 64), [1, 2, 4, 8, 16]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_audit_detects_altered_missing_and_unlisted_documents(
    spark, tiny_dir, tmp_path, out_dir
):
    manifest_df = jobs.write_manifest(spark, tiny_dir, out_dir)
    expected = manifest(load(tiny_dir, "documents"))
    assert_same_rows(
        manifest_df, [(doc_id, *entry) for doc_id, entry in expected.items()]
    )
    # Simulate corruption: append a space to one text and change another document's ID.
    changes = {
        "text": expr("if(doc_id = 3, text || ' ', text)"),
        "doc_id": expr("if(doc_id = 5, -5, doc_id)"),
    }
    documents_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    documents_df.withColumns(changes).write.parquet(f"{tmp_path}/documents.parquet")

    audit_df = jobs.audit_documents(
        spark, str(tmp_path), out_dir, trusted_root=expected[0][2]
    )

    expected_failures = [(3, "altered"), (5, "missing"), (-5, "unlisted")]
    assert_same_rows(
        audit_df.where("NOT verified").select("doc_id", "status"), expected_failures
    )
    assert audit_df.where("status = 'intact'").count() == len(expected) - 2
    assert (
        jobs.audit_documents(spark, tiny_dir, out_dir, trusted_root=sha256("other"))
        .where("verified")
        .isEmpty()
    )


@pytest.mark.parametrize("fanout", [2, 3])
def test_certificate_detects_rows_deleted_from_both_data_and_manifest(spark, fanout):
    langs = ["en"] * 23 + [None] * 4 + ["fr", "de", "de"]
    rows = [
        dict(zip(DOCUMENT_FIELDS, (n, None, lang, n, EDGE_CASE_TEXTS[n % 5])))
        for n, lang in enumerate(langs)
    ]
    entries = manifest(rows, fanout)

    def certify(documents, manifest_ids=None):
        manifest_ids = (
            {row["doc_id"] for row in documents}
            if manifest_ids is None
            else manifest_ids
        )
        schema = "doc_id long, leaf string, subroot string, root string, proof array<struct<left string, right string>>"
        manifest_df = spark.createDataFrame(
            [(doc_id, *entries[doc_id]) for doc_id in manifest_ids], schema
        ).coalesce(1)
        documents_df = spark.createDataFrame(documents, DOCUMENT_SCHEMA).coalesce(1)
        return MerkleTree(fanout=fanout).certify(
            documents_df, manifest_df, trusted_root=entries[0][2]
        )

    def get_coverage(doc_id):
        return Fraction(
            1,
            math.prod(
                len(step["left"] + step["right"]) // 64 + 1
                for step in entries[doc_id][3]
            ),
        )

    assert certify(rows).is_whole and get_coverage(0) == get_coverage(1)
    # Simulate corruption: replace a row with a duplicate of its sibling, which contributes the same coverage.
    duplicate_cert = certify([rows[1], *rows[1:]])
    assert (
        duplicate_cert == AuditCertificate(30, 0, 0, 0, 1, 1 - get_coverage(0))
        and not duplicate_cert.is_whole
    )
    corrupted_cert = certify(
        [*rows[:27], rows[28] | {"text": "other"}, rows[29] | {"doc_id": None}],
        set(entries) - {27},
    )
    assert corrupted_cert == AuditCertificate(
        27, 1, 1, 1, 0, 1 - get_coverage(27) - get_coverage(28) - get_coverage(29)
    )
    assert certify([]) == AuditCertificate(0, 0, 0, 0, 0, 0)


def test_certify_documents_accepts_only_dataset_matching_trusted_root(
    spark, tiny_dir, tmp_path, out_dir
):
    manifest_df = jobs.write_manifest(spark, tiny_dir, out_dir)
    root = manifest_df.first().root
    n_rows = manifest_df.count()
    manifest_df.where("doc_id <> 7").write.parquet(f"{tmp_path}/manifest")
    spark.read.parquet(f"{tiny_dir}/documents.parquet").where("doc_id <> 7").write.save(
        f"{tmp_path}/documents.parquet"
    )

    assert_same_rows(
        jobs.certify_documents(spark, tiny_dir, out_dir, root),
        [(True, n_rows, 0, 0, 0, 0, 1.0)],
    )
    *counts, coverage = jobs.certify_documents(
        spark, str(tmp_path), f"{tmp_path}/manifest", root
    ).first()
    assert counts == [False, n_rows - 1, 0, 0, 0, 0] and coverage < 1
