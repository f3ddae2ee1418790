"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

The quantised distance between two vectors differs from the true distance by at most the sum of their quantisation
errors. A pair is pruned only when this bound proves that k other candidates are nearer, so there is no loss of recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from pairloom.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from pairloom.llm.documents import deduplicate_by_key
from pairloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_bounds
from pairloom.llm.staging import keep_union, staging
from pairloom.operators.layout import repartition_if_small
from pairloom.shipping import broadcast_object
from pairloom.sources.tables import require_columns

# Each pass broadcasts a query block of about this size. Tasks join it to their staged candidate blocks tile by tile.
QUERY_BLOCK_BYTES = 16 << 20
CANDIDATE_BLOCK_BYTES = 4 << 20
TILE_QUERIES, TILE_CANDIDATES = 128, 4096

_BLOCK_SCHEMA = "size int, ids binary, vectors binary, origin binary, codes binary"
_TOP_K_SCHEMA = "query_id long, scores array<double>, vec_ids array<long>"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_CODE = 127
# Avoids division by zero for a vector at the origin. Any scale is safe because the actual error is measured.
_MIN_SCALE = 1e-100
# Allowance for floating-point rounding in quantised distances, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-6


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
    candidate_block_bytes: int = CANDIDATE_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean distance in
    double precision. Ties are broken by the smaller id, and a query never matches its own id. Only vectors of the same
    dimension are compared. Rows are deduplicated by id, and dropped if the id is null or the vector is null, zero, or
    has a null or non-finite component. A query with fewer than ``k`` candidates returns all of them, if any.

    Candidates are quantised and staged once, and are not shuffled again. Queries are broadcast one block per pass, and
    only the per-task top-k lists are shuffled. Each pass is materialised before the next one starts.
    """
    with staging(queries.sparkSession, "vectors") as stage:
        quantise = partial(_quantise, block_bytes=candidate_block_bytes, k=k)
        blocks, queries = stage(
            map_batches(
                repartition_if_small(_vectors(candidates)), quantise, _BLOCK_SCHEMA
            )
        ), stage(_vectors(queries))
        n_passes = _count_blocks(queries, query_block_bytes, extra_bytes=16 * k)
        query_blocks = (
            queries.where(f"pmod(xxhash64(vec_id), {n_passes}) = {bucket}")
            for bucket in range(n_passes)
        )
        neighbour_dfs = (
            _join_wave(query_block, blocks, k) for query_block in query_blocks
        )
        return keep_union(
            queries.sparkSession, neighbour_dfs, _NEIGHBOUR_SCHEMA, "neighbours"
        )


def _join_wave(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Find the neighbours of one query block among all candidates. Fails if the block is too large to broadcast."""
    broadcast_queries = broadcast_object(
        {
            vectors.shape[1]: (ids, vectors)
            for ids, vectors in _iter_valid_vectors(queries.toArrow())
        }
    )
    partial_top_k = map_batches(
        blocks, partial(_search_blocks, queries=broadcast_queries, k=k), _TOP_K_SCHEMA
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(by_query, partial(_merge_top_k, k=k), _NEIGHBOUR_SCHEMA)


def _vectors(table: DataFrame) -> DataFrame:
    require_columns(table, ["vec_id", "embedding"], "The table of vectors")
    vectors_df = table.select(
        col("vec_id").cast("long"), col("embedding").alias("embedding")
    )
    return deduplicate_by_key(vectors_df, "vec_id", "embedding").where(
        size("embedding") > 0
    )


def _count_blocks(vectors: DataFrame, block_bytes: int, extra_bytes: int = 0) -> int:
    total_bytes = vectors.agg(F.sum(8 * (size("embedding") + 1) + extra_bytes)).first()[
        0
    ]
    return math.ceil((total_bytes or 1) / block_bytes)


class _QuantizedVectors:
    """Vectors quantised to int8 codes, with a per-vector scale and quantisation error."""

    def __init__(self, vectors: np.ndarray):
        self.scales = np.maximum(np.abs(vectors).max(axis=1) / _MAX_CODE, _MIN_SCALE)
        self.codes = np.rint(vectors / self.scales[:, None]).astype(np.int8)
        dequantised = self.codes * self.scales[:, None]
        self.squares = np.square(dequantised).sum(axis=1)
        self.errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(self.squares)

    def to_bytes(self) -> bytes:
        return (
            np.stack([self.scales, self.squares, self.errors]).tobytes()
            + self.codes.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, n_vectors: int) -> _QuantizedVectors:
        instance = cls.__new__(cls)
        header = np.frombuffer(data, float, 3 * n_vectors)
        instance.scales, instance.squares, instance.errors = header.reshape(
            3, n_vectors
        )
        instance.codes = np.frombuffer(data, np.int8, offset=header.nbytes).reshape(
            n_vectors, -1
        )
        return instance

    def upper_bounds(self, other: _QuantizedVectors) -> np.ndarray:
        """Return an upper bound on the true distance of each pair."""
        dot_products = self._products(other) * self.scales[:, None] * other.scales
        distances = np.sqrt(
            np.maximum(self.squares[:, None] + other.squares - 2 * dot_products, 0)
        )
        return distances + self.errors[:, None] + other.errors

    def may_be_within(
        self, other: _QuantizedVectors, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose quantised distance is at most the row's threshold plus both errors.

        Squaring this inequality and solving for the dot product of the codes gives three terms, each a row factor
        times a column factor. One rank-3 matrix product then yields all minimum dot products without a square root.
        """
        radii = thresholds + self.errors
        with np.errstate(over="ignore", invalid="ignore"):
            row_factors = np.stack(
                [self.squares - radii**2, np.ones_like(radii), -2 * radii]
            ) / (2 * self.scales)
            column_factors = np.stack(
                [
                    np.ones_like(other.errors),
                    other.squares - other.errors**2,
                    other.errors,
                ]
            )
            # An infinite threshold may produce NaN; negating the comparison keeps those pairs.
            return ~(
                self._products(other) < row_factors.T @ (column_factors / other.scales)
            )

    def _products(self, other: _QuantizedVectors) -> np.ndarray:
        # BLAS has no integer matmul, but float sums of integers are exact as long as they fit in the mantissa.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        return self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T


def _quantise(batches: Batches, block_bytes: int, k: int) -> Iterator[Columns]:
    """Yield blocks of same-dimension candidates with their codes. Vectors are stored as float32 when lossless."""
    for all_ids, all_vectors in (
        group for batch in batches for group in _iter_valid_vectors(pa.table(batch))
    ):
        rows_per_block = min(
            max(block_bytes // all_vectors[0].nbytes, 1), TILE_CANDIDATES
        )
        for start in range(0, len(all_ids), rows_per_block):
            rows = slice(start, start + rows_per_block)
            ids, vectors = _drop_excess_duplicates(
                all_ids[rows], all_vectors[rows], k + 1
            )
            # Centre the block: distances are translation-invariant, and smaller norms give smaller errors.
            origin = np.median(vectors, axis=0)
            with np.errstate(over="ignore"):
                vectors_f32 = vectors.astype(np.float32)
            arrays = (
                ids,
                vectors_f32 if (vectors_f32 == vectors).all() else vectors,
                origin,
            )
            yield [len(origin)], *([array.tobytes()] for array in arrays), [
                _QuantizedVectors(vectors - origin).to_bytes()
            ]


def _search_blocks(batches: Batches, queries: Broadcast, k: int) -> Iterator[Columns]:
    """Yield each query's sorted top-k scores and candidate ids across all blocks in a partition."""
    searches = {
        dim: _TopKSearch(ids, vectors, k)
        for dim, (ids, vectors) in queries.value.items()
    }
    for batch in batches:
        for block in batch.to_pylist():
            if block["size"] in searches:
                searches[block["size"]].visit(block)
    yield from (search.lists() for search in searches.values())


class _TopKSearch:
    """Top-k search state for same-dimension queries, with one max-heap of the nearest candidates per query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self._limits = np.full(len(ids), np.inf)

    def visit(self, block: dict) -> None:
        ids = np.frombuffer(block["ids"], np.int64)
        origin = np.frombuffer(block["origin"])
        k = self._k
        dtype = f"f{len(block['vectors']) // len(ids) // len(origin)}"
        vectors = np.frombuffer(block["vectors"], dtype).reshape(len(ids), -1)
        codes = _QuantizedVectors.from_bytes(block["codes"], len(ids))
        thresholds = self._limits
        for tile_start in range(0, len(self._ids), TILE_QUERIES):
            tile = slice(tile_start, tile_start + TILE_QUERIES)
            query_codes = _QuantizedVectors(self._vectors[tile] - origin)
            if len(ids) > k and np.isinf(thresholds[tile]).any():
                # Use the (k + 1)-th smallest upper bound, since one candidate may be the query itself.
                thresholds[tile] = np.fmin(
                    thresholds[tile],
                    np.partition(query_codes.upper_bounds(codes), k, axis=1)[:, k],
                )
            candidate_mask = query_codes.may_be_within(codes, thresholds[tile])
            for row in np.flatnonzero(candidate_mask.any(axis=1)):
                query_idx = tile_start + row
                candidate_idx = np.flatnonzero(candidate_mask[row])
                candidate_idx = candidate_idx[
                    ids[candidate_idx] != self._ids[query_idx]
                ]
                scores = np.sqrt(
                    np.square(vectors[candidate_idx] - self._vectors[query_idx]).sum(
                        axis=1
                    )
                )
                thresholds[query_idx] = min(
                    thresholds[query_idx],
                    _update_top_k(
                        self._heaps[query_idx], scores, ids[candidate_idx], k
                    ),
                )

    def lists(self) -> Columns:
        top_k_lists = [
            sorted((-score, -vec_id) for score, vec_id in heap) for heap in self._heaps
        ]
        offsets = lengths_to_offsets([len(top_k) for top_k in top_k_lists])
        flat = np.array(
            [pair for top_k in top_k_lists for pair in top_k],
            [("scores", float), ("vec_ids", np.int64)],
        )
        return self._ids, *(
            Ragged(flat[name].copy(), offsets).to_lists() for name in flat.dtype.names
        )


def _update_top_k(
    heap: list[tuple[float, int]], scores: np.ndarray, ids: np.ndarray, k: int
) -> float:
    """Merge candidates into the top-k heap and return the k-th best score, or infinity if the heap is not full."""
    top_idx = np.lexsort((ids, scores))[:k]
    for score, vec_id in zip(scores[top_idx].tolist(), ids[top_idx].tolist()):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(
            heap, (-score, -vec_id)
        )
    return -heap[0][0] if len(heap) == k else np.inf


def _iter_valid_vectors(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, vectors)`` for the finite, non-zero vectors, grouped by dimension."""
    dims = pc.list_value_length(table["embedding"]).to_numpy()
    for dim in np.unique(dims):
        rows = table.filter(dims == dim)
        vectors = (
            Ragged.of_lists(rows["embedding"].combine_chunks())
            .values.astype(float)
            .reshape(len(rows), -1)
        )
        if (is_valid := np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)).any():
            yield rows["vec_id"].to_numpy()[is_valid], vectors[is_valid]


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector. Duplicates always tie, so the rest can never rank."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((ids, group_ids))
    keep_idx = np.sort(
        order[concat_ranges(0, np.diff(run_bounds(group_ids[order]))) < max_copies]
    )
    return ids[keep_idx], vectors[keep_idx]


def _merge_top_k(batches: Batches, k: int) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, ["query_id"]):
        query_ids, scores, ids = (column.to_pylist() for column in batch.columns)
        neighbours = []
        for start, stop in pairwise(bounds):
            merged = islice(
                heapq.merge(*map(zip, scores[start:stop], ids[start:stop])), k
            )
            neighbours += [
                (query_ids[start], rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(merged, 1)
            ]
        if neighbours:
            yield [list(column) for column in zip(*neighbours)]
