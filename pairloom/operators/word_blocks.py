"""Per-block NumPy and Arrow kernels for training the word model.

A *context* is a target word in one sentence pair. It has a *link* to each distinct source word of that pair, and every
link belongs to a *cell*, a (source word, target word) combination. A block's *layout* is a single row that stores these
as packed arrays. Its *state* is one row per epoch: the ``losses`` under that epoch's probabilities, plus the
``expected`` counts and ``partial_sums`` used to compute the next epoch's probabilities. A cell is *shared* if its
target word also occurs in other blocks. Counts for shared cells are stored only in the partial sums.

Source words are encoded as ids, with smaller ids for more frequent words. Contexts and cells are sorted by target word,
and links and cells then by source id, so each delta takes about one byte. Blocks exchange data in packets, one per
*shard* of the source ids, so epochs never read or shuffle word strings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairloom.operators.packed_numbers import (
    delta_decode,
    decode_byte_planes,
    decode_varints,
    concat_binaries,
    sizes_to_offsets,
    delta_encode,
    encode_byte_planes,
    encode_varints,
)

# Likelihood floor that keeps the loss finite when the model assigns a word zero probability.
MIN_LIKELIHOOD = 1e-9
# Initial probability for cells missing from the warm-start model. Cells initialised to 0 could never be learned.
UNSEEN_PROBABILITY = 0.01

# Approximate number of links or cells per chunk, chosen so that working arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 16

# ``target_cells`` is the cell count per target word. ``shared_id`` is 0 unless the word also occurs in other blocks.
_CELL_VARINTS = ("source_gaps", "cell_source", "target_cells", "shared_id")
_CONTEXT_VARINTS = (
    "target_contexts",
    "context_size",
    "context_count",
    "context_trains",
)
CELL_COLUMNS = ("block", "n_shards", *_CELL_VARINTS)
LAYOUT_COLUMNS = (*CELL_COLUMNS, *_CONTEXT_VARINTS, "link_cell", "link_count")
_LOSS_TYPE = pa.struct(
    [("trains", pa.bool_()), ("n_words", pa.int64()), ("loss_sum", pa.float64())]
)

STATE_SCHEMA = (
    "block int, expected binary, "
    "partial_sums array<struct<shard: int, key_gaps: binary, partials: binary>>, "
    "losses array<struct<trains: boolean, n_words: bigint, loss_sum: double>>"
)
BLOCK_SCHEMA = ", ".join(
    [
        "block int",
        "n_shards int",
        "target_words array<string>",
        *(f"{name} binary" for name in LAYOUT_COLUMNS[2:]),
    ]
)
SOURCES_SCHEMA = "size int, gaps binary, counts binary"
TOTALS_SCHEMA = "block int, shard int, values binary, is_first binary"
WORD_REQUEST_SCHEMA = "block int, shard int, gaps binary"
WORD_RESPONSE_SCHEMA = "block int, shard int, words string"
CELL_SCHEMA = "block int, cell int, source_word string, target_word string"
ENTRY_SCHEMA = "source_word string, target_word string, probability double"


def count_words(texts: pa.Array) -> pa.Array:
    word_counts = [Counter(text.lower().split()) for text in texts.to_pylist()]
    result_type = pa.struct({"words": pa.string(), "counts": pa.list_(pa.int32())})
    return pa.array(
        [(" ".join(counter), list(counter.values())) for counter in word_counts],
        result_type,
    )


def pack_sources(ids: pa.Array, counts: pa.Array) -> pa.Array:
    """Encode each pair's source ids and counts compactly, since they are replicated to all of its contexts."""
    sizes = ids.value_lengths().to_numpy()
    flat_ids = ids.flatten().to_numpy()
    order = np.argsort(np.repeat(np.arange(len(sizes)), sizes) << 32 | flat_ids)
    packed = (
        encode_varints(values, sizes)
        for values in (
            delta_encode(flat_ids[order], sizes),
            counts.flatten().to_numpy()[order],
        )
    )
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int32()), *packed], ["size", "gaps", "counts"]
    )


def pack_block(contexts: pa.Table, n_shards: int) -> pa.Table:
    """Build a block's layout row by dictionary-encoding the words and cells of its contexts."""
    encoded_targets = contexts["target_word"].combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded_targets.indices)
    columns = {
        name: contexts[name].combine_chunks().take(order)
        for name in contexts.column_names
    }
    sizes = columns["size"].to_numpy()
    target_ids = encoded_targets.indices.take(order).to_numpy().astype(np.int64)
    target_contexts = np.bincount(target_ids)
    offsets = np.append(0, np.cumsum(target_contexts))

    link_cell = np.empty(sizes.sum(), np.uint32)
    link_count = np.empty(sizes.sum(), np.uint32)
    cell_keys = []
    for target_slice, link_slice in _iter_chunk_slices(
        np.add.reduceat(sizes, offsets[:-1])
    ):
        context_slice = slice(offsets[target_slice.start], offsets[target_slice.stop])
        ids = delta_decode(
            decode_varints(concat_binaries(columns["gaps"][context_slice])),
            sizes[context_slice],
        )
        unique_keys, cell_indices = _factorize_sorted(
            np.repeat(target_ids[context_slice] << 32, sizes[context_slice]) | ids
        )
        link_cell[link_slice] = delta_encode(
            cell_indices,
            sizes[context_slice],
            np.searchsorted(unique_keys, target_ids[context_slice] << 32),
        )
        link_count[link_slice] = decode_varints(
            concat_binaries(columns["counts"][context_slice])
        )
        cell_keys.append(unique_keys)
    cell_keys = np.concatenate(cell_keys)
    target_cells, (source_ids, cell_source) = np.bincount(
        cell_keys >> 32
    ), _factorize_sorted(cell_keys & 0xFFFFFFFF)

    varint_columns = {
        "source_gaps": np.diff(source_ids, prepend=0),
        "cell_source": delta_encode(cell_source, target_cells),
        "target_cells": target_cells,
        "shared_id": columns["shared_id"].to_numpy()[offsets[:-1]],
        "target_contexts": target_contexts,
        "context_size": sizes,
        "context_count": np.asarray(columns["count"]),
        "context_trains": np.asarray(columns["trains"]),
    }
    layout = {
        "block": columns["block"][:1],
        "n_shards": pa.array([n_shards], pa.int32()),
        "target_words": _to_single_list_array(encoded_targets.dictionary),
        **{name: encode_varints(values) for name, values in varint_columns.items()},
        "link_cell": pa.array([encode_byte_planes(link_cell)]),
        "link_count": pa.array(
            [
                encode_byte_planes(
                    link_count, np.min_scalar_type(link_count.max()).itemsize
                )
            ]
        ),
    }
    return pa.table(layout)


def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's initial state using uniform probabilities."""
    for block in _blocks(batches):
        yield pa.record_batch(
            _run_expectation_step(block, np.ones(len(block["cell_source"])))
        )


def restart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's initial state, warm-started from a previous model's probabilities in ``known``."""
    for block in _blocks(batches):
        probabilities = np.full(len(block["cell_source"]), UNSEEN_PROBABILITY)
        if known_entries := block["known"]:
            probabilities[known_entries.field("cell")] = known_entries.field(
                "probability"
            )
        yield pa.record_batch(_run_expectation_step(block, probabilities))


def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one EM iteration and yield each block's state for the next epoch."""
    for block in _blocks(batches):
        yield pa.record_batch(
            _run_expectation_step(block, _compute_next_probabilities(block))
        )


def add_up(packets: pa.Table) -> pa.Table:
    """Aggregate one shard's ``partial_sums`` into a total per source word and a probability per shared cell.

    ``is_first`` flags the keys for which a block is the lowest-numbered contributor.
    """
    packets = packets.sort_by("block")
    sizes = pc.binary_length(packets["partials"]).to_numpy() // 8
    key_deltas, partials = (
        concat_binaries(packets[name].combine_chunks())
        for name in ("key_gaps", "partials")
    )
    encoded_keys = pa.array(
        delta_decode(decode_varints(key_deltas), sizes)
    ).dictionary_encode()
    keys = encoded_keys.dictionary.to_numpy()
    key_indices = encoded_keys.indices.to_numpy()
    # Dictionary indices are assigned in order of first occurrence.
    is_first = np.diff(np.maximum.accumulate(key_indices), prepend=-1) > 0
    counts, (_, source_indices) = np.bincount(
        key_indices, np.frombuffer(partials)
    ), _factorize_sorted(keys & 0xFFFFFFFF)
    totals = np.bincount(source_indices, counts)[source_indices]
    values = np.where(keys >> 32, _safe_divide(counts, totals), totals)[key_indices]
    result_columns = {
        "values": _split_into_binaries(values, sizes),
        "is_first": _split_into_binaries(is_first, sizes),
    }
    return pa.table(
        {"block": packets["block"], "shard": packets["shard"], **result_columns}
    )


def ask_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield vocabulary lookup requests for each block's source ids, grouped by shard."""
    for block in _blocks(batches):
        order, shards, sizes = _by_shard(block, block["source_ids"])
        deltas = encode_varints(delta_encode(block["source_ids"][order], sizes), sizes)
        yield pa.record_batch(
            {
                "block": np.full_like(shards, block["block"]),
                "shard": shards,
                "gaps": deltas,
            }
        )


def spell(questions: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Resolve the source ids in one shard's lookup requests to space-separated words."""
    vocabulary = vocabulary.sort_by("source_id")
    ids = vocabulary["source_id"].to_numpy()
    words = vocabulary["source_word"].combine_chunks()
    requested_indices = (
        np.searchsorted(ids, np.cumsum(decode_varints(deltas)))
        for deltas in questions["gaps"].to_pylist()
    )
    responses = pa.chunked_array(
        [
            pc.binary_join(_to_single_list_array(words.take(indices)), " ")
            for indices in requested_indices
        ],
        pa.string(),
    )
    return pa.table(
        {"block": questions["block"], "shard": questions["shard"], "words": responses}
    )


def all_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each block into one row per cell."""
    for block in _blocks(batches):
        for cell_indices, word_columns in _iter_cells_with_words(
            block, np.arange(len(block["cell_source"]), dtype=np.int32)
        ):
            yield pa.record_batch(
                {
                    "block": np.full_like(cell_indices, block["block"]),
                    "cell": cell_indices,
                    **word_columns,
                }
            )


def entries(
    batches: Iterator[pa.RecordBatch], min_probability: float
) -> Iterator[pa.RecordBatch]:
    """Emit one row per cell whose next-epoch probability is at least ``min_probability``.

    To avoid duplicates, a shared cell is emitted only by the first block that contains it.
    """
    for block in _blocks(batches):
        probabilities = _compute_next_probabilities(block)
        output_mask = probabilities >= min_probability
        output_mask[block["shared_cells"]] &= _unpack_sums(block, "is_first", np.bool_)[
            1
        ]
        for cell_indices, word_columns in _iter_cells_with_words(
            block, np.flatnonzero(output_mask)
        ):
            yield pa.record_batch(
                {**word_columns, "probability": probabilities[cell_indices]}
            )


def _compute_next_probabilities(block: dict) -> np.ndarray:
    """Normalise each source word's counts to sum to 1, using the globally aggregated ``partial_sums`` in ``sums``."""
    source_totals = np.zeros(len(block["source_ids"]))
    source_totals[block["own_sources"]], shared_probabilities = _unpack_sums(
        block, "values", np.float64
    )
    probabilities = _safe_divide(
        np.frombuffer(block["expected"]), source_totals[block["cell_source"]]
    )
    probabilities[block["shared_cells"]] = shared_probabilities
    return probabilities


def _unpack_sums(block: dict, field: str, dtype: type) -> list[np.ndarray]:
    """Decode one field of ``sums`` into two arrays in block order: one for ``own_sources``, one for shared cells."""
    order, _, _ = _by_shard(block, _build_partial_sum_keys(block))
    values = np.empty(len(order), dtype)
    values[order] = np.frombuffer(concat_binaries(block["sums"].field(field)), dtype)
    return np.split(values, [len(block["own_sources"])])


def _run_expectation_step(block: dict, probabilities: np.ndarray) -> dict:
    """Compute the loss under ``probabilities`` and distribute each training context's count across its links."""
    sizes = block["context_size"]
    counts = block["context_count"]
    is_train = block["context_trains"] > 0
    delta_planes, count_planes = (
        np.frombuffer(block[name], "u1").reshape(-1, sizes.sum())
        for name in ("link_cell", "link_count")
    )
    cell_offsets = np.repeat(
        sizes_to_offsets(block["target_cells"]), block["target_contexts"]
    )
    expected_counts = np.zeros(len(probabilities))
    likelihood = np.empty(len(sizes))
    for context_slice, link_slice in _iter_chunk_slices(sizes):
        cell_indices = delta_decode(
            decode_byte_planes(delta_planes[:, link_slice]),
            sizes[context_slice],
            cell_offsets[context_slice],
        )
        link_offsets = sizes_to_offsets(sizes[context_slice])
        weights = decode_byte_planes(count_planes[:, link_slice]).astype(float)
        n_words = np.add.reduceat(weights, link_offsets)
        weights *= probabilities.take(cell_indices)
        weight_sums = np.add.reduceat(weights, link_offsets)
        weights *= np.repeat(
            _safe_divide(counts[context_slice] * is_train[context_slice], weight_sums),
            sizes[context_slice],
        )
        np.add.at(expected_counts, cell_indices, weights)
        likelihood[context_slice] = weight_sums / n_words

    loss = -counts * np.log(np.maximum(likelihood, MIN_LIKELIHOOD))
    losses = [
        (
            train_flag,
            counts[is_train == train_flag].sum(),
            loss[is_train == train_flag].sum(),
        )
        for train_flag in np.unique(is_train)
    ]
    shared_counts = expected_counts[block["shared_cells"]]
    # Runs of zeros compress to almost nothing on disk.
    expected_counts[block["shared_cells"]] = 0
    return {
        "block": pa.array([block["block"]], pa.int32()),
        "expected": [expected_counts.tobytes()],
        "partial_sums": _to_single_list_array(
            _pack_partial_sums(block, expected_counts, shared_counts)
        ),
        "losses": _to_single_list_array(pa.array(losses, _LOSS_TYPE)),
    }


def _pack_partial_sums(
    block: dict, expected_counts: np.ndarray, shared_counts: np.ndarray
) -> pa.StructArray:
    """Build per-shard packets for global aggregation: source word totals over unshared cells, then shared counts."""
    partials = np.concatenate(
        [
            np.bincount(block["cell_source"], expected_counts)[block["own_sources"]],
            shared_counts,
        ]
    )
    keys = _build_partial_sum_keys(block)
    order, shards, sizes = _by_shard(block, keys)
    packets = [
        shards,
        encode_varints(delta_encode(keys[order], sizes), sizes),
        _split_into_binaries(partials[order], sizes),
    ]
    return pa.StructArray.from_arrays(packets, ["shard", "key_gaps", "partials"])


def _build_partial_sum_keys(block: dict) -> np.ndarray:
    """Return an aggregation key for each partial sum, consistent across all contributing blocks."""
    source_ids = block["source_ids"]
    is_shared = block["shared_id"] > 0
    target_ids = np.repeat(
        block["shared_id"][is_shared], block["target_cells"][is_shared]
    )
    return np.concatenate(
        [
            source_ids[block["own_sources"]],
            target_ids << 32 | source_ids[block["cell_source"][block["shared_cells"]]],
        ]
    )


def _by_shard(
    block: dict, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition keys into shards by the source id in their low 32 bits.

    Returns the indices that sort by (shard, key), the non-empty shard ids, and the number of keys in each.
    """
    order = np.argsort(keys, kind="stable")
    shards = ((keys[order] & 0xFFFFFFFF) % block["n_shards"]).astype(
        np.min_scalar_type(block["n_shards"])
    )
    sizes = np.bincount(shards)
    return (
        order[np.argsort(shards, kind="stable")],
        np.flatnonzero(sizes).astype(np.int32),
        sizes[sizes > 0],
    )


def _iter_cells_with_words(
    block: dict, cell_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield chunks of cell indices with their source and target words, using the lookup results in ``spellings``."""
    words_in_shard_order = pc.split_pattern(
        block["spellings"].field("words"), " "
    ).flatten()
    source_words = words_in_shard_order.take(
        np.argsort(_by_shard(block, block["source_ids"])[0])
    )
    target_ends = np.cumsum(block["target_cells"])
    for start in range(0, len(cell_indices), _CHUNK_SIZE):
        chunk = cell_indices[start : start + _CHUNK_SIZE]
        target_words = block["target_words"].take(
            np.searchsorted(target_ends, chunk, "right")
        )
        yield chunk, {
            "source_word": source_words.take(block["cell_source"][chunk]),
            "target_word": target_words,
        }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Decode each row into a dictionary, with lists as Arrow arrays and varint columns as NumPy arrays.

    Link columns stay encoded. ``own_sources`` holds the indices of source words with at least one unshared cell.
    """

    def decode_field(name: str, value: pa.Scalar):
        if isinstance(value, pa.BinaryScalar):
            return (
                decode_varints(value.as_buffer())
                if name in _CELL_VARINTS + _CONTEXT_VARINTS
                else value.as_buffer()
            )
        return value.values if isinstance(value, pa.ListScalar) else value.as_py()

    for batch in batches:
        for row_index in range(len(batch)):
            block = {
                name: decode_field(name, batch[name][row_index])
                for name in batch.column_names
            }
            block["source_ids"] = np.cumsum(block["source_gaps"])
            block["cell_source"] = delta_decode(
                block["cell_source"], block["target_cells"]
            )
            is_shared = np.repeat(block["shared_id"] > 0, block["target_cells"])
            block["shared_cells"] = np.flatnonzero(is_shared)
            block["own_sources"] = np.flatnonzero(
                np.bincount(block["cell_source"][~is_shared])
            )
            yield block


def _iter_chunk_slices(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Chunk consecutive groups of the given sizes without splitting any, yielding (group slice, element slice)."""
    offsets = np.append(0, np.cumsum(sizes))
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_SIZE, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(sizes)]):
        yield slice(start, stop), slice(offsets[start], offsets[stop])


def _factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_values, ranks.take(encoded.indices.to_numpy())


def _split_into_binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [part.tobytes() for part in np.split(values, sizes_to_offsets(sizes)[1:])],
        pa.binary(),
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
