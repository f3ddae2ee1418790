"""Compute exact Jaccard similarities within candidate neighbourhoods of any size.

Each neighbourhood is split into blocks of bounded size. A pair of blocks forms a tile, whose similarities one task
computes as a matrix product. A document is sent only to tiles where it has a candidate, so the cost of a long chain of
revisions is linear. The same holds for a large cluster of near-duplicates: documents so close to the majority shingle
set that any two must meet the threshold form a core, and pairs within the core are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pairloom.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from pairloom.llm.components import find_local_roots
from pairloom.llm.ragged import Ragged, lengths_to_offsets, run_bounds
from pairloom.llm.staging import Stage
from pairloom.llm.words import (
    dictionary_encode_words,
    encode_windows,
    get_window_starts,
)
from pairloom.operators.skew import join_salted

# Each document counts as at least 1/_MAX_BLOCK_TEXTS of a block, which bounds the number of documents per block.
_MAX_BLOCK_TEXTS = 1024
_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-6

_TILE_KEYS = ("neighbourhood", "low", "high")
_CANDIDATE_COLUMNS = ("neighbourhood", "doc_id", "n_copies", "text")


@dataclass(frozen=True)
class CandidateVerifier:
    """Verify materialised candidates with ``neighbourhood``, ``doc_id``, ``text`` and a duplicate count, ``n_copies``.

    Materialised ``edges`` map a ``doc_id`` to each ``leader`` of its candidate groups. A leader and the members of its
    group are compared.
    """

    threshold: float
    shingle_words: int
    block_bytes: int

    def link_counts(
        self, candidates: DataFrame, edges: DataFrame, stage: Stage
    ) -> DataFrame:
        """Return rows of ``doc_id``, a connected ``root`` and a partial ``n_similar`` count for the caller to sum."""
        flagged = stage(self._with_cores(candidates))
        core_docs = flagged.where("is_core").drop("text")
        core_stats = core_docs.groupBy("neighbourhood").agg(
            F.min("doc_id").alias("root"), F.sum("n_copies").alias("size")
        )
        core_counts = join_salted(core_docs, core_stats, "neighbourhood").selectExpr(
            "doc_id", "root", "size - n_copies"
        )
        tiles = self._tiles(flagged, edges, stage)
        return map_batches(
            tiles, self._count, "doc_id long, root long, n_similar long"
        ).union(core_counts)

    def links(self, candidates: DataFrame, edges: DataFrame, stage: Stage) -> DataFrame:
        """Return each pair that meets the threshold as ``doc_id``, a greater ``other_id`` and their ``similarity``."""
        tiles = self._tiles(candidates.withColumn("is_core", lit(False)), edges, stage)
        return map_batches(
            tiles, self._list, "doc_id long, other_id long, similarity double"
        )

    def _with_cores(self, candidates: DataFrame) -> DataFrame:
        """Add ``is_core`` by comparing every block with its neighbourhood's first block, which serves as a sample."""
        blocks = self._in_blocks(candidates.withColumn("is_core", lit(False)))
        n_replicas = when(col("block") == 0, col("n_blocks")).otherwise(1)
        replicas = blocks.where("n_blocks > 1").withColumn(
            "other", explode(sequence(lit(0), n_replicas - 1))
        )
        schema = "neighbourhood long, doc_id long, n_copies long, text string, is_core boolean"
        flagged = map_batches(_shuffle_to_tiles(replicas), self._mark_cores, schema)
        return flagged.union(blocks.where("n_blocks = 1").select(*flagged.columns))

    def _tiles(self, flagged: DataFrame, edges: DataFrame, stage: Stage) -> DataFrame:
        blocks = self._in_blocks(flagged).where("n_outer_blocks > 0")
        multi_block = blocks.where("n_blocks > 1")
        diagonal = blocks.where(~col("is_core")).withColumn("other", col("block"))
        return _shuffle_to_tiles(
            diagonal.unionByName(
                multi_block.join(
                    _find_candidate_blocks(multi_block, edges, stage), "doc_id"
                )
            )
        )

    def _in_blocks(self, flagged: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood into blocks, numbering non-core (outer) blocks before core blocks."""
        weight = greatest(
            octet_length("text"), lit(self.block_bytes // _MAX_BLOCK_TEXTS)
        )

        def count_blocks(condition: Column) -> Column:
            return least(
                ceil(F.sum(when(condition, weight)) / self.block_bytes),
                count_if(condition),
            )

        n_outer = count_blocks(~col("is_core"))
        n_core = count_blocks(col("is_core"))
        block_counts = flagged.groupBy("neighbourhood").agg(
            n_outer.alias("n_outer_blocks"), (n_outer + n_core).alias("n_blocks")
        )
        start = expr("if(is_core, n_outer_blocks, 0)")
        stop = expr("if(is_core, n_blocks, n_outer_blocks)")
        block = start + pmod(xxhash64("doc_id"), stop - start)
        return join_salted(flagged, block_counts, "neighbourhood").withColumn(
            "block", block
        )

    def _mark_cores(self, batches: Batches) -> Iterator[Columns]:
        """Flag core documents by their overlap with the shingles found in a majority of the sample.

        By inclusion-exclusion, two documents containing a and b of the m majority shingles share at least a + b - m.
        Each core document contributes its own half of the overlap required to meet the threshold.
        """
        for rows, bounds in rebatch_by_group(batches, _TILE_KEYS):
            for start, stop in pairwise(bounds):
                tile = rows[start:stop]
                (n_sample, right_start), (shingles, row_indices) = _get_block_bounds(
                    tile
                ), self._shingles(tile)
                is_majority = (
                    2 * np.bincount(shingles, row_indices < n_sample) > n_sample
                )
                overlap = (
                    np.bincount(row_indices, is_majority[shingles])
                    - np.count_nonzero(is_majority) / 2
                )
                min_overlap = (
                    np.bincount(row_indices) * self.threshold / (1 + self.threshold)
                )
                yield *tile.select(_CANDIDATE_COLUMNS)[right_start:].columns, (
                    overlap > min_overlap + _ROUNDING_TOLERANCE
                )[right_start:]

    def _count(self, batches: Batches) -> Iterator[Columns]:
        for rows, bounds in rebatch_by_group(batches, _TILE_KEYS):
            doc_ids = rows["doc_id"].to_numpy()
            n_copies = rows["n_copies"].to_numpy()
            roots = doc_ids.copy()
            n_similar = np.zeros(len(rows), np.int64)
            for start, stop in pairwise(bounds):
                left, right, _ = self._tile_links(rows[start:stop])
                roots[start:stop] = doc_ids[
                    start + find_local_roots(stop - start, left, right)
                ]
                np.add.at(n_similar, start + left, n_copies[start + right])
                np.add.at(n_similar, start + right, n_copies[start + left])
            yield doc_ids[n_similar > 0], roots[n_similar > 0], n_similar[n_similar > 0]

    def _list(self, batches: Batches) -> Iterator[Columns]:
        for rows, bounds in rebatch_by_group(batches, _TILE_KEYS):
            doc_ids = rows["doc_id"].to_numpy()
            for start, stop in pairwise(bounds):
                left, right, similarities = self._tile_links(rows[start:stop])
                yield *np.sort(
                    [doc_ids[start + left], doc_ids[start + right]], axis=0
                ), similarities

    def _tile_links(
        self, tile: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices and similarities of matching pairs within a tile's single block or across its two blocks."""
        (n_left, right_start), (shingles, row_indices) = _get_block_bounds(
            tile
        ), self._shingles(tile)
        set_sizes = np.bincount(row_indices)
        doc_freq = np.bincount(shingles)

        # A shingle unique to one document adds nothing to any intersection; one found in all documents adds 1 to each.
        intersections = np.full(
            (n_left, len(tile) - right_start),
            np.count_nonzero(doc_freq == len(tile)),
            float,
        )
        is_informative = (doc_freq > 1) & (doc_freq < len(tile))
        postings = Ragged(
            row_indices[is_informative[shingles]],
            lengths_to_offsets(doc_freq[is_informative]),
        )
        chunk_size = max(_MATRIX_CELLS // len(tile), 1)
        for start in range(0, len(postings), chunk_size):
            chunk = postings.take(
                np.arange(start, min(start + chunk_size, len(postings)))
            )
            incidence = np.zeros((len(tile), len(chunk)), np.float32)
            incidence[chunk.values, chunk.owners()] = 1
            intersections += incidence[:n_left] @ incidence[right_start:].T

        similarities = intersections / (
            set_sizes[:n_left, None] + set_sizes[right_start:] - intersections
        )
        left, right = np.nonzero(
            np.triu(similarities >= self.threshold, 1 - right_start)
        )
        return left, right + right_start, similarities[left, right]

    def _shingles(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle id, row index) pairs as two arrays.

        Shingles are identified by their words rather than by hashes.
        """
        words = dictionary_encode_words(tile["text"])[0]
        starts = get_window_starts(words, self.shingle_words)
        shingle_ids = pd.factorize(
            encode_windows(words, starts.values, self.shingle_words)
        )[0]
        pair_keys = np.sort(shingle_ids * len(tile) + starts.owners())
        return np.divmod(pair_keys[run_bounds(pair_keys)[:-1]], len(tile))


def _find_candidate_blocks(
    blocks: DataFrame, edges: DataFrame, stage: Stage
) -> DataFrame:
    """Pair each ``doc_id`` with every ``other`` block where it has a candidate. Core documents skip core blocks."""
    assignments = blocks.select("doc_id", "block", "is_core")
    members = stage(
        assignments.join(edges, "doc_id").unionByName(
            assignments.withColumn("leader", col("doc_id"))
        )
    )
    group_blocks = members.select(
        "leader", col("block").alias("other"), "is_core"
    ).distinct()
    eligible_blocks = group_blocks.withColumn(
        "is_core", expr("explode(if(is_core, array(false), array(false, true)))")
    )
    matches = join_salted(members, eligible_blocks, ["leader", "is_core"])
    return matches.where("other != block").select("doc_id", "other").distinct()


def _shuffle_to_tiles(replicas: DataFrame) -> DataFrame:
    """Repartition and sort document replicas by the tile formed by their ``block`` and ``other`` block."""
    tile_coords = least("block", "other").alias("low"), greatest(
        "block", "other"
    ).alias("high")
    tiles = replicas.select(*_CANDIDATE_COLUMNS, "block", *tile_coords)
    return tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "doc_id"
    )


def _get_block_bounds(tile: pa.RecordBatch) -> tuple[int, int]:
    """Return the row offsets at which a tile's lower block ends and its higher block starts."""
    blocks = tile["block"].to_numpy()
    return int(blocks.searchsorted(tile["low"][0].as_py(), "right")), int(
        blocks.searchsorted(tile["high"][0].as_py())
    )
