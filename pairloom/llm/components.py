"""Connected components by iterative local contraction. No task needs all the edges of a node or a component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from pairloom.llm.batches import Batches, Columns, map_batches
from pairloom.llm.staging import Stage
from pairloom.operators.skew import join_salted

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node ID in its component.

    Each task contracts one partition of the edges. Nodes that appear in several partitions connect their local roots,
    forming a much smaller graph for the next level. Edges are range-partitioned by an endpoint hash that is reseeded
    at each level, so even a long chain shrinks by a constant factor per iteration.
    """
    levels, edges = [], stage(edges.toDF("a", "b"))
    while (n_edges := edges.count()) or not levels:
        node_hashes = [xxhash64(endpoint, lit(len(levels))) for endpoint in ("a", "b")]
        partitioned = edges.repartitionByRange(
            n_edges // edges_per_task + 1, least(*node_hashes), greatest(*node_hashes)
        )
        local_roots = map_batches(partitioned, _contract_edges, "node long, root long")
        node_roots = stage(
            local_roots.groupBy("node").agg(
                F.min("root").alias("root"), collect_set("root").alias("roots")
            )
        )
        levels.append(node_roots.select("node", "root"))
        root_edges = node_roots.select(
            col("root").alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.where("a != b").distinct()

    roots = levels.pop()
    for level in reversed(levels):
        merged = join_salted(level, roots.toDF("root", "final_root"), "root", "left")
        roots = merged.select("node", coalesce("final_root", "root").alias("root"))
    return roots


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(n_nodes)``, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        yield nodes, nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
