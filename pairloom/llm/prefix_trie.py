"""Build a prefix trie over conversation turns and compute the savings from sharing each prefix.

When conversations are sorted by their turns, those with a common prefix form a contiguous interval. It extends as long
as the longest common prefix (LCP) of adjacent rows is at least the prefix length, so both bounds are found by binary
search in a sparse table of LCP minima. No stack or tree traversal is needed: subtree totals are differences of
cumulative sums over the interval.

Work is bounded in both row count and depth. The sorted rows are split into blocks; a prefix that spans several blocks
is searched in each and its intervals are merged. Long conversations are split into bands of turns, and each band is
sorted independently, keyed by a hash of all preceding turns.

A turn is identified by 120 bits of the SHA-256 of its depth, role and text, and a prefix by the XOR of its turn hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    desc,
    explode,
    expr,
    lag,
    lead,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from pairloom.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from pairloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from pairloom.llm.ranking import with_positions
from pairloom.llm.sparse_table import SparseTable
from pairloom.llm.staging import Stage, keep, staging
from pairloom.llm.turns import LONG_CONVERSATION_TURNS, number_turns
from pairloom.operators.skew import join_salted

BLOCK_CONVERSATIONS = 1024
BAND_TURNS = 256

_HASH_FIELDS = ("high", "low")
_INTERVAL_SCHEMA = (
    "node binary, parent binary, depth long, conv_id long, first_rank long, last_rank long, "
    "n_leaves long, saved_tokens long, ends string"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes. ``nodes`` has one row per distinct prefix, including the empty one:

    - ``conv_id`` and ``depth`` identify the node by its smallest member id and its number of turns.
      ``parent_conv_id`` is the parent node's ``conv_id``, or null for the root.
    - ``n_convs`` counts its member conversations, ``n_children`` its children, and ``n_leaves`` its subtree's leaves.
    - ``saved_tokens`` is the sum over the subtree of each node's ``n_convs - 1`` times the size of its last turn.
    - ``ends_sha256`` hashes the ascending, comma-separated decimal ids of the conversations that end at this node.
    - ``first_rank`` and ``last_rank`` bound its members in ``ranks``, within the ``band`` that contains its depth.
    """

    nodes: DataFrame
    ranks: DataFrame
    band_turns: int

    def members(self, conv_id: int, depth: int) -> DataFrame:
        """Return the ``conv_id`` of every conversation that starts with the given node's prefix."""
        node = self.nodes.where(
            (col("conv_id") == conv_id) & (col("depth") == depth)
        ).first()
        if node is None:
            raise KeyError(
                f"No node of depth {depth} has {conv_id} as its smallest member."
            )
        band_ranks = self.ranks.where(col("band") == depth // self.band_turns)
        return band_ranks.where(
            col("rank").between(node.first_rank, node.last_rank)
        ).select("conv_id")


def build_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    block_conversations: int = BLOCK_CONVERSATIONS,
    band_turns: int = BAND_TURNS,
    long_turns: int = LONG_CONVERSATION_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``size`` computes a turn's size from its role and text, and defaults to the text length in code points.
    ``conv_ids`` may include conversations with no turns, which end at the root.

    Turns are ordered by number (nulls first), then by role and text. Duplicate rows count as separate turns, a null
    role or text is treated as empty, and texts are compared without truncation. Rows with a null ``conv_id`` and extra
    columns are ignored. Empty input produces no nodes, not even a root.
    """
    with staging(conversations.sparkSession, "prefix-trie") as stage:
        all_ids = conversations.select("conv_id")
        all_ids = (
            all_ids if conv_ids is None else all_ids.union(conv_ids.select("conv_id"))
        )
        steps = _hash_turns(
            number_turns(conversations, stage, long_turns), all_ids, size
        )
        bands = stage(_split_into_bands(steps, band_turns))
        ranked = with_positions(
            bands, "band", ["stem", "path", "goes_on", "conv_id"], stage
        )
        blocks = _with_deeper_bands(_with_lcp(ranked, block_conversations))
        blocks = blocks.repartition("band", "block").sortWithinPartitions(
            "band", "position"
        )
        nodes = keep(
            _merge_intervals(
                stage(map_batches(blocks, _search_blocks, _INTERVAL_SCHEMA)), stage
            ),
            "trie-nodes",
        )
        ranks = keep(
            ranked.select("band", col("position").alias("rank"), "conv_id"),
            "trie-ranks",
        )
    return PrefixTrie(nodes, ranks, band_turns)


def _hash_turns(
    turns: DataFrame, conv_ids: DataFrame, size: Column | None
) -> DataFrame:
    """Convert each turn to a step (hash and size), and add the same empty root step to every conversation."""
    digest = sha2(concat_ws(":", "turn", octet_length("role"), "role", "text"), 256)
    size = zeroifnull(length("text") if size is None else size).cast("long")
    hash_parts = (
        conv(substring("digest", start, 15), 16, 10).cast("long") for start in (1, 16)
    )
    steps = turns.withColumn("digest", digest).select(
        "conv_id", "turn", *hash_parts, size
    )
    roots = (
        conv_ids.select(col("conv_id").cast("long"))
        .dropna()
        .distinct()
        .select("*", *[lit(0)] * 4)
    )
    return steps.union(roots).toDF("conv_id", "depth", *_HASH_FIELDS, "size")


def _split_into_bands(steps: DataFrame, band_turns: int) -> DataFrame:
    """Return one row per conversation and band.

    ``path`` holds the band's steps, ``stem`` the hash of the preceding prefix, and ``goes_on`` whether a band follows.
    """
    path = sort_array(collect_list(struct("depth", *_HASH_FIELDS, "size"))).alias(
        "path"
    )
    conv_window = Window.partitionBy("conv_id").orderBy("band")
    prior_bands = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = struct(
        *(
            zeroifnull(bit_xor(name).over(prior_bands)).alias(name)
            for name in _HASH_FIELDS
        )
    )
    return (
        steps.groupBy("conv_id", expr(f"depth div {band_turns}").alias("band"))
        .agg(path, *(bit_xor(name).alias(name) for name in _HASH_FIELDS))
        .withColumns(
            {"stem": prefix_hash, "goes_on": lead("band").over(conv_window).isNotNull()}
        )
        .drop(*_HASH_FIELDS)
    )


def _with_lcp(ranked: DataFrame, block_size: int) -> DataFrame:
    """Add each row's ``lcp`` with the previous row, the size of that common prefix (``shared``), and a ``leaf`` flag.

    The first and last row of each block are replicated to the adjacent blocks so lag and lead work across boundaries.
    """

    def get_block_id(offset: int) -> Column:
        return expr(f"(position + {offset}) div {block_size}")

    def compute_lcp(other: str) -> Column:
        matches = array_append(
            zip_with(
                "path", f"{other}.path", lambda left, right: left.eqNullSafe(right)
            ),
            False,
        )
        return when(
            col("stem") == col(f"{other}.stem"), array_position(matches, False) - 1
        ).otherwise(0)

    row = struct("stem", "path")
    block_window = Window.partitionBy("band", "block").orderBy("position")
    lcp_size = aggregate(
        F.slice("path.size", 1, col("lcp").cast("int")),
        lit(0).cast("long"),
        lambda a, b: a + b,
    )
    is_leaf = ~col("goes_on") & (compute_lcp("after") < F.size("path"))
    return (
        ranked.withColumn("block", explode(sequence(get_block_id(-1), get_block_id(1))))
        .withColumns(
            {
                "before": lag(row).over(block_window),
                "after": lead(row).over(block_window),
            }
        )
        .where(col("block") == get_block_id(0))
        .withColumn("lcp", compute_lcp("before"))
        .withColumns({"shared": lcp_size, "leaf": is_leaf.cast("long")})
        .drop("before", "after", "width")
    )


def _with_deeper_bands(bands: DataFrame) -> DataFrame:
    """Roll up totals from a conversation's later bands, which are in the subtree of every prefix in the current one."""
    window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("band"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bands.withColumns(
        {"leaf": F.sum("leaf").over(window), "all_shared": F.sum("shared").over(window)}
    )


def _search_blocks(batches: Batches) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, ["band", "block"]):
        yield from (
            _compute_prefix_intervals(batch[start:stop])
            for start, stop in pairwise(bounds)
        )


def _compute_prefix_intervals(block: pa.RecordBatch) -> Columns:
    """Return one row per prefix in a block, with its interval in the block and its partial node aggregates."""
    conv_ids, ranks, lcps, shared, all_shared, leaves, has_next_band = (
        block[name].to_numpy(zero_copy_only=False)
        for name in (
            "conv_id",
            "position",
            "lcp",
            "shared",
            "all_shared",
            "leaf",
            "goes_on",
        )
    )
    lengths = block["path"].value_lengths().to_numpy()
    steps = block["path"].flatten()
    rows = np.repeat(np.arange(len(block)), lengths)
    n_steps = concat_ranges(1, lengths)
    lcp_table = SparseTable(lcps)
    left_bounds = rows - lcp_table.reach(rows, -1, n_steps, rows)
    right_bounds = rows + lcp_table.reach(rows + 1, 1, n_steps, len(block) - 1 - rows)

    # All members of a prefix produce the same interval, so deduplicate by keeping the first.
    step_idx = np.flatnonzero(left_bounds == rows)
    first = left_bounds[step_idx]
    last = right_bounds[step_idx]
    n_steps = n_steps[step_idx]
    row_starts = step_idx - n_steps + 1

    def sum_intervals(values: np.ndarray) -> np.ndarray:
        sums = lengths_to_offsets(values)
        return sums[last + 1] - sums[first]

    hashes = np.bitwise_xor.accumulate(np.pad(_unpack_hashes(steps), ((1, 0), (0, 0))))
    base_hashes = _unpack_hashes(block["stem"])[first] ^ hashes[row_starts]
    nodes, parents = (
        Ragged((base_hashes ^ hashes[idx]).ravel(), 2 * np.arange(len(step_idx) + 1))
        for idx in (step_idx + 1, step_idx)
    )
    cumulative_sizes = lengths_to_offsets(steps.field("size").to_numpy())
    ancestor_size = cumulative_sizes[step_idx] - cumulative_sizes[row_starts]
    in_prior_block = lcps[first] >= n_steps
    saved_tokens = (
        sum_intervals(all_shared)
        - shared[first] * ~in_prior_block
        - (last - first + in_prior_block) * ancestor_size
    )

    # Identical conversations are adjacent, in ascending id order, and sort before any that extend them.
    terminal_rows = np.flatnonzero(~has_next_band)
    offsets = lengths_to_offsets(lengths)
    last_steps = (
        offsets[left_bounds[offsets[terminal_rows + 1] - 1]]
        + lengths[terminal_rows]
        - 1
    )
    id_offsets = pa.array(
        np.append(np.searchsorted(last_steps, step_idx), len(terminal_rows)), pa.int32()
    )
    terminal_ids = pc.binary_join(
        pa.ListArray.from_arrays(
            id_offsets, pa.array(conv_ids[terminal_rows]).cast(pa.string())
        ),
        ",",
    )
    return (
        nodes.to_binary(),
        parents.to_binary(),
        steps.field("depth").take(step_idx),
        SparseTable(conv_ids).minimum(first, last),
        ranks[first],
        ranks[last],
        sum_intervals(leaves),
        saved_tokens,
        terminal_ids,
    )


def _unpack_hashes(structs: pa.StructArray) -> np.ndarray:
    return np.column_stack([structs.field(name).to_numpy() for name in _HASH_FIELDS])


def _merge_intervals(intervals: DataFrame, stage: Stage) -> DataFrame:
    """Merge each prefix's per-block intervals, then add its parent id, child count and digest of terminal ids."""
    aggs = {
        "conv_id": F.min,
        "first_rank": F.min,
        "last_rank": F.max,
        "n_leaves": F.sum,
        "saved_tokens": F.sum,
    }
    nodes = intervals.groupBy("node", "parent", "depth").agg(
        *(fn(name).alias(name) for name, fn in aggs.items())
    )
    nodes = stage(nodes.withColumn("parent", when(col("depth") > 0, col("parent"))))
    parents = nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    children = nodes.groupBy("parent").count().toDF("node", "n_children")
    terminal_ids = (
        intervals.where("ends <> ''")
        .repartition("node")
        .sortWithinPartitions("node", "first_rank")
    )
    digests = map_batches(
        terminal_ids.select("node", "ends"),
        _hash_terminal_ids,
        "node binary, ends_sha256 string",
    )
    joined = (
        join_salted(nodes, parents, "parent", "left")
        .join(children, "node", "left")
        .join(digests, "node", "left")
    )
    return joined.select(
        *("conv_id", "depth", "parent_conv_id"),
        expr("last_rank - first_rank + 1").alias("n_convs"),
        zeroifnull("n_children").alias("n_children"),
        *("n_leaves", "saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
        *("first_rank", "last_rank"),
    )


def _hash_terminal_ids(batches: Batches) -> Iterator[Columns]:
    """Hash the ids of the conversations that end at each node.

    SHA-256 is sequential, so a node's ids are streamed through a single task, one block at a time.
    """
    digests = {}
    for batch in batches:
        for node, terminal_ids in zip(*batch.to_pydict().values()):
            separator = b"," if node in digests else b""
            digests.setdefault(node, hashlib.sha256()).update(
                separator + terminal_ids.encode()
            )
        pending = digests.popitem()
        yield list(digests), [digest.hexdigest() for digest in digests.values()]
        digests = dict([pending])
    yield list(digests), [digest.hexdigest() for digest in digests.values()]
