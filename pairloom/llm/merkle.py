"""Merkle manifests for tables: a root hash that commits to every row, and an inclusion proof for each row.

Rows are the leaves of one tree per group, and the group roots (subroots) are the leaves of a top-level tree. Each level
is a pivot: conditional aggregates put a parent's children into one column per slot. Hashing those columns together
gives the parent, and a child's siblings are the columns other than its own.

Levels are computed in tiers. Each tier needs one shuffle, which partitions nodes into tiles that each hold a complete
subtree. With a fanout of 2, four tiers cover a trillion rows. Tasks hold at most one tile and run no Python code.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline_outer,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from pairloom.llm.documents import column, deduplicate_by_key
from pairloom.llm.ranking import with_positions
from pairloom.llm.staging import Stage, keep, staging
from pairloom.sources.tables import require_columns

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Audit statuses for a row or manifest entry.
INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNLISTED = "unlisted"

_PROOF_TYPE = "array<struct<left string, right string>>"
_HASH_CHARS = 64


@dataclass(frozen=True)
class AuditCertificate:
    """Summary of an audit. ``n_repeated`` counts duplicate intact rows, excluding the first at each leaf position.

    ``coverage`` is the total weight of the intact leaves, where the root has weight 1 and each node splits its weight
    equally among its children. By Kraft's equality it is 1 iff every leaf is present. It is not a fraction of the rows.
    """

    n_intact: int
    n_altered: int
    n_missing: int
    n_unlisted: int
    n_repeated: int
    coverage: Fraction

    @property
    def is_whole(self) -> bool:
        """Whether the copy contains every row the root commits to exactly once, and no other rows."""
        return self.coverage == 1 and not (
            self.n_altered or self.n_missing or self.n_unlisted or self.n_repeated
        )


@dataclass(frozen=True)
class MerkleTree:
    """Merkle hashing scheme for a table. All hashes are SHA-256, encoded and concatenated as lowercase hex.

    A leaf hashes a row's ``fields``, each encoded as ``-`` if null and as ``<UTF-8 byte length>:<text>`` otherwise.
    Leaves are sorted by ``key`` within each ``group``. Each run of ``fanout`` adjacent nodes, including a shorter final
    run, is hashed into a parent until one node remains. Subroots are combined the same way, sorted by group as UTF-8
    text with nulls first. ``tile_nodes`` limits the work per task and does not affect the result.
    """

    key: str = "doc_id"
    group: str = "lang"
    fields: Sequence[str] = DOCUMENT_FIELDS
    fanout: int = 2
    tile_nodes: int = 1024

    def __post_init__(self):
        if not 2 <= self.fanout <= self.tile_nodes:
            raise ValueError(
                "A node needs at least two children, and a tile room for them."
            )

    def manifest(self, table: DataFrame) -> DataFrame:
        """Build a manifest with the ``leaf``, ``subroot``, ``root`` and ``proof`` of each key.

        A proof lists the ``left`` and ``right`` siblings from leaf to root. A single row is its own root with an empty
        proof, and an empty table gives an empty manifest. Null is a separate group, and text is never truncated before
        hashing. Null keys are dropped and duplicate keys keep the greatest leaf hash; an audit reports the dropped
        rows. Other columns are ignored.
        """
        require_columns(table, [self.key, self.group], "The table to hash")
        group = coalesce(concat(lit("+"), column(self.group).cast("string")), lit(""))
        with staging(table.sparkSession, "merkle-tree") as stage:
            leaves = stage(
                table.select(column(self.key), group, self._leaf(table)).toDF(
                    "name", "tree", "hash"
                )
            )
            row_tiers = self._climb(deduplicate_by_key(leaves, "name", "hash"), stage)
            subroots = (
                row_tiers[-1]
                .where("position = 0")
                .select("tree", lit(""), "top")
                .toDF("name", "tree", "hash")
            )
            *lower, top_tier = self._climb(subroots, stage)
            groups = _propagate_proofs(
                top_tier.withColumns({"subroot": col("top"), "root": col("top")}), lower
            )
            groups = groups.selectExpr(
                "name AS tree", "0L AS position", "hash AS subroot", "root", "proof"
            )
            entries = _propagate_proofs(groups, row_tiers).select(
                "name", "hash", "subroot", "root", "proof"
            )
            return keep(
                entries.toDF(self.key, "leaf", "subroot", "root", "proof"), "manifest"
            )

    def audit(
        self, table: DataFrame, manifest: DataFrame, trusted_root: str | None = None
    ) -> DataFrame:
        """Verify a copy of the table against its manifest, returning the manifest columns and a result for each row.

        ``folded_root`` is recomputed from the row's current content and its proof; the row is ``verified`` if that
        matches the manifest's root. Pass ``trusted_root`` if the manifest itself may have been modified. ``status``
        also flags entries with no row and rows with no entry. Every row is checked, including duplicates.
        """
        actual_leaves = table.select(
            column(self.key), self._leaf(table).alias("found_leaf")
        )
        expected_root = col("root") if trusted_root is None else lit(trusted_root)
        status = when(isnull("leaf"), UNLISTED).when(isnull("found_leaf"), MISSING)
        return (
            manifest.join(actual_leaves, self.key, "full")
            .withColumn(
                "folded_root", compute_root_from_proof(col("found_leaf"), col("proof"))
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == expected_root, lit(False))
            )
            .withColumn(
                "status", status.when(col("verified"), INTACT).otherwise(ALTERED)
            )
            .drop("found_leaf")
        )

    def certify(
        self, table: DataFrame, manifest: DataFrame, trusted_root: str
    ) -> AuditCertificate:
        """Verify a copy's integrity and completeness against ``trusted_root``, without trusting its manifest.

        Deleting a row along with its manifest entry leaves all other proofs valid, so ``audit`` cannot detect it. Here
        it lowers ``coverage`` below 1. An empty copy has zero coverage. Only counts per distinct leaf weight are
        collected to the driver; with a fanout of 2 there is one weight per level.
        """

        def multiply_by_arity(acc: Column, step: Column) -> Column:
            return acc * (
                length(concat(step["left"], step["right"])) / _HASH_CHARS + 1
            ).cast("long")

        n_shares = when(
            col("verified"), aggregate("proof", lit(1).cast("long"), multiply_by_arity)
        )
        path = when(col("verified"), unhex(sha2(concat("leaf", to_json("proof")), 256)))
        by_path = (
            self.audit(table, manifest, trusted_root)
            .groupBy("status", n_shares.alias("n_shares"), path)
            .count()
        )
        totals = by_path.groupBy("status", "n_shares").agg(F.sum("count"), count("*"))
        counts = Counter()
        n_repeated = 0
        coverage = Fraction()
        for status, denominator, n_rows, n_leaves in totals.collect():
            counts[status] += n_rows
            if status == INTACT:
                n_repeated = n_repeated + n_rows - n_leaves
                coverage = coverage + Fraction(n_leaves, denominator)
        return AuditCertificate(
            *(counts[status] for status in (INTACT, ALTERED, MISSING, UNLISTED)),
            n_repeated,
            coverage,
        )

    def _leaf(self, table: DataFrame) -> Column:
        require_columns(table, self.fields, "The table to hash")
        texts = (column(name).cast("string") for name in self.fields)
        length_prefixed = (
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
        return sha2(concat(*length_prefixed), 256)

    def _climb(self, leaves: DataFrame, stage: Stage) -> list[DataFrame]:
        """Build each ``tree``'s tiers bottom-up, giving every node a ``tile``, a tile root (``top``) and a proof."""
        nodes = with_positions(leaves, "tree", ["name"], stage)
        width = nodes.agg(F.max("width")).first()[0] or 1
        tiers = []
        while width > 1 or not tiers:
            spans = [1]
            while spans[-1] < width and spans[-1] * self.fanout <= self.tile_nodes:
                spans.append(spans[-1] * self.fanout)
            tiers.append(stage(self._tier(nodes, spans)))
            width = -(-width // spans[-1])
            tile_root_exprs = "tree", "tile AS name", "tile AS position", "top AS hash"
            first_per_tile = tiers[-1].where(f"position % {spans[-1]} = 0")
            nodes = first_per_tile.selectExpr(
                *tile_root_exprs, f"(width - 1) div {spans[-1]} + 1 AS width"
            )
        return tiers

    def _tier(self, nodes: DataFrame, spans: Sequence[int]) -> DataFrame:
        """Build one tier. ``spans`` gives the number of input nodes under a single node at each level."""
        member = struct(
            "name", "position", "hash", array().cast(_PROOF_TYPE).alias("proof")
        )
        tiles = nodes.withColumn("tile", expr(f"position div {spans[-1]}")).repartition(
            "tree", "tile"
        )
        level = tiles.withColumn("members", array(member))
        for span in spans[:-1]:
            level = self._parents(level, span)
        return level.select(
            "tree", "tile", "width", col("hash").alias("top"), inline_outer("members")
        )

    def _parents(self, level: DataFrame, span: int) -> DataFrame:
        """Pivot a level into its parent level, adding one step to the proof of each descendant in ``members``."""
        slots = [f"slot_{slot}" for slot in range(self.fanout)]
        child_slot = col("position") % self.fanout
        is_root = col("width") <= span
        pivoted = level.groupBy(
            "tree", "tile", "width", expr(f"position div {self.fanout}").alias("parent")
        ).agg(
            *(
                F.max(when(child_slot == slot, col("hash"))).alias(name)
                for slot, name in enumerate(slots)
            ),
            flatten(collect_list("members")).alias("members"),
        )

        def get_siblings(slot: int) -> Column:
            sides = {"left": slots[:slot], "right": slots[slot + 1 :]}
            return struct(
                *(concat_ws("", *names).alias(side) for side, names in sides.items())
            )

        def extend_proof(member: Column) -> Column:
            slot = call_function("div", member["position"], lit(span)) % self.fanout
            step = get(array(*map(get_siblings, range(self.fanout))), slot.cast("int"))
            return member.withField("proof", concat(member["proof"], array(step)))

        return pivoted.select(
            *("tree", "tile", "width", col("parent").alias("position")),
            when(is_root, col(slots[0]))
            .otherwise(sha2(concat_ws("", *slots), 256))
            .alias("hash"),
            when(is_root, col("members"))
            .otherwise(transform("members", extend_proof))
            .alias("members"),
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into a single digest, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def build_audit_report(
    original: DataFrame, copy: DataFrame, tree: MerkleTree = MerkleTree()
) -> DataFrame:
    """Audit ``copy`` against the manifest of ``original``, replacing each proof with its digest."""
    audited = tree.audit(copy, tree.manifest(original))
    return audited.withColumn("proof", proof_digest(col("proof"))).withColumnRenamed(
        "proof", "proof_sha256"
    )


def _propagate_proofs(nodes: DataFrame, tiers: Sequence[DataFrame]) -> DataFrame:
    """Propagate proofs down to the leaves, appending each node's proof to the proofs in the tile below it."""
    for tier in reversed(tiers):
        parents = nodes.selectExpr(
            "tree", "position AS tile", "subroot", "root", "proof AS upper_proof"
        )
        nodes = tier.join(parents, ["tree", "tile"]).withColumn(
            "proof", concat("proof", "upper_proof")
        )
    return nodes
