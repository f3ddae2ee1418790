"""Near-duplicate candidate generation with an LSH Forest of MinHash prefix tries (Bawa, Condie and Ganesan 2005).

Each tree keys a document by a slice of its signature. Sorting the keys flattens the trie, so the documents under a
node form a contiguous run with a common prefix. Starting from its leaves, each document shortens its matched prefixes
one step at a time, smallest node first, until it reaches the target recall. This skips its largest nodes, where
boilerplate would match it with many unrelated documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    row_number,
    substring,
)

from pairloom.llm.batches import Batches, Columns, map_batches
from pairloom.llm.hashing import BASE, mix64
from pairloom.llm.minhash import LABEL_TYPE
from pairloom.llm.ragged import Ragged, concat_ranges, run_bounds
from pairloom.llm.staging import Stage
from pairloom.operators.skew import join_salted

# Stop shortening prefixes once a pair at the similarity threshold has this collision probability.
_ENOUGH_CHANCE = 0.4


@dataclass(frozen=True)
class LSHForest:
    """LSH Forest parameters. ``recall`` is the minimum recall at the threshold; it is higher for more similar pairs."""

    n_trees: int = 48
    max_prefix: int = 8
    recall: float = 0.9999

    @property
    def signature_size(self) -> int:
        return self.n_trees * self.max_prefix

    def min_prefix(self, similarity: float) -> int:
        return max(
            (
                n
                for n in range(1, self.max_prefix + 1)
                if similarity**n >= _ENOUGH_CHANCE
            ),
            default=1,
        )

    def recall_by_nodes_left(self, similarity: float) -> np.ndarray:
        """Return the guaranteed recall when any k of a document's nodes are skipped, indexed by k.

        A match is missed only if every shared node is skipped. Each label matches with probability ``similarity``,
        which gives the distribution of the number of shared nodes per tree and, by convolution, across the forest.
        """
        collision_probs = similarity ** np.arange(
            self.min_prefix(similarity), self.max_prefix + 1
        )
        tree_pmf = -np.diff([1, *collision_probs, 0])
        return 1 - np.cumsum(reduce(np.convolve, [tree_pmf] * self.n_trees))

    def spare_nodes(self, similarity: float) -> int:
        """Return how many nodes a document can skip while still meeting the target recall."""
        recalls = self.recall_by_nodes_left(similarity)
        if recalls[0] < self.recall:
            raise ValueError(
                f"The recall at {similarity} is at most {recalls[0]:.6f}; add trees."
            )
        return int(np.count_nonzero(recalls >= self.recall)) - 1


def find_candidate_edges(
    texts: DataFrame, forest: LSHForest, threshold: float, stage: Stage
) -> DataFrame:
    """Return edges from each ``doc_id`` with a ``signature`` to the ``leader`` (minimum ID) of each node it visits.

    The tries are range-partitioned, so a large node is spread over many tasks and yields one edge per member.
    """
    n_skipped = forest.spare_nodes(threshold)
    width = forest.max_prefix * np.dtype(LABEL_TYPE).itemsize
    trie_keys = [
        concat(
            lit(np.array(tree, LABEL_TYPE).tobytes()),
            substring("signature", tree * width + 1, width),
        )
        for tree in range(forest.n_trees)
    ]
    leaves = texts.where("signature IS NOT NULL").select(
        "doc_id", explode(array(*trie_keys)).alias("spelling")
    )
    tries = leaves.repartitionByRange("spelling", "doc_id").sortWithinPartitions(
        "spelling"
    )
    schema = (
        "doc_id long, node long, depth int, size long, leader long, is_whole boolean"
    )
    members = stage(
        map_batches(
            tries,
            partial(_emit_node_members, min_prefix=forest.min_prefix(threshold)),
            schema,
        )
    )

    partials = members.where(~col("is_whole")).drop("size", "leader")
    totals = partials.groupBy("node").agg(
        count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    memberships = members.where("is_whole").unionByName(
        join_salted(partials, totals.where("size > 1"), "node")
    )
    # All documents rank nodes in the same order, so together a pair skips no more shared nodes than one of them does.
    size_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "depth", "node")
    )
    visited = memberships.withColumn("nodes_left", size_rank).where(
        col("nodes_left") > n_skipped
    )
    return visited.where("doc_id != leader").select("doc_id", "leader").distinct()


def _emit_node_members(batches: Batches, min_prefix: int) -> Iterator[Columns]:
    """Yield the members of nodes that have multiple documents or touch a batch boundary (``is_whole`` is false)."""
    for leaves in batches:
        doc_ids = leaves["doc_id"].to_numpy()
        trie_keys = Ragged.of_bytes(leaves["spelling"], LABEL_TYPE).values.reshape(
            len(leaves), -1
        )
        prefixes = np.zeros(len(leaves), np.uint64)
        for depth, labels in enumerate(trie_keys.T):
            prefixes = mix64(prefixes + np.uint64(BASE) + labels)
            if depth < min_prefix:
                continue
            bounds = run_bounds(prefixes)
            starts, sizes = bounds[:-1], np.diff(bounds)
            is_whole = (starts > 0) & (bounds[1:] < len(leaves))
            selected = np.flatnonzero((sizes > 1) | ~is_whole)
            rows = concat_ranges(starts[selected], sizes[selected])
            nodes = np.repeat(selected, sizes[selected])
            leaders = np.minimum.reduceat(doc_ids, starts)
            depths = np.full(len(rows), depth)
            yield doc_ids[rows], prefixes[rows].view(np.int64), depths, sizes[
                nodes
            ], leaders[nodes], is_whole[nodes]
