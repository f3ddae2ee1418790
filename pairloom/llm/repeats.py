"""Exact substring deduplication: find and remove every passage that is repeated in a corpus (Lee et al. 2022).

The suffix array is sparse and bucketed by seed. It contains only anchors whose seed occurs at least twice, each with a
few hundred bytes of surrounding context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from pairloom.llm.anchors import AnchorSegmenter
from pairloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    chunk_by_size,
    slice_text_batches,
    rebatch_by_group,
)
from pairloom.llm.documents import column, deduplicate_by_key, select_texts
from pairloom.llm.ragged import Ragged, lengths_to_offsets
from pairloom.llm.staging import Stage, keep, staging
from pairloom.llm.suffix_sort import compute_match_extents
from pairloom.operators.layout import repartition_if_small
from pairloom.operators.skew import join_salted

_ANCHOR_SCHEMA = "doc_id long, start long, size int, lead int, key long, stretch long"
_SEGMENT_SCHEMA = (
    "doc_id long, start long, lead int, key long, n_parts long, data binary"
)
_MATCH_SCHEMA = "doc_id long, start long, end long, lead int, key long, data binary"
_SPAN_REMOVAL_SCHEMA = (
    "n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
# Each additional pass groups the windows of an oversized bucket more finely by this factor.
_FAN_OUT = 8


@dataclass(frozen=True)
class RepeatFinder:
    """Finds every byte covered by a substring of ``window`` UTF-8 bytes that also occurs at another position.

    All occurrences count, including overlapping ones and those in the same document. Matches never cross document
    boundaries, and the result is exact. Buckets larger than ``bucket_size`` are sorted in parts. Candidates that may
    match across parts are rekeyed on more of their bytes and sorted again until every bucket fits.

    A maximal span of repeated bytes is removed if it has at least ``min_bytes`` bytes or ``min_words`` words.

    A null text is treated as empty, texts are never truncated, and empty input produces no rows. Rows with a null id
    are dropped, and rows are deduplicated by id. Other columns may have any name.
    """

    window: int = 400
    bucket_size: int = 1024
    min_bytes: int = 0
    min_words: int | None = None

    def __post_init__(self):
        if self.window < 1 or self.bucket_size < 2:
            raise ValueError(
                "A window needs at least one byte, and a bucket room for two suffixes."
            )

    @property
    def _seed(self) -> int:
        return max(self.window // 4, 1)

    def remove(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``n_bytes``, maximal removed ``spans`` (start, end) and ``kept`` bytes."""
        return self._cut(select_texts(documents))

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove repeated spans from ``text``, preserving all columns.

        Partially covered characters are removed entirely, and documents reduced to whitespace are dropped. If present,
        ``n_chars`` is updated to match the new text. Documents without repeats are unchanged.
        """
        deduped = deduplicate_by_key(documents, "doc_id", "text")
        other_cols = struct(
            *(column(name) for name in deduped.columns if name != "text")
        ).alias("row")
        packed = deduped.select(
            col("doc_id").cast("long"),
            "text",
            isnull("text").alias("is_null"),
            other_cols,
        )
        cleaned = self._cut(repartition_if_small(packed), whole_characters=True)
        is_changed = F.size("spans") > 0
        text = when(~col("is_null"), col("kept").cast("string"))
        columns = {name: col("row")[name] for name in deduped.columns} | {"text": text}
        if "n_chars" in columns:
            length = F.length(text).cast(deduped.schema["n_chars"].dataType)
            columns["n_chars"] = when(is_changed, length).otherwise(columns["n_chars"])
        return (
            cleaned.where(~is_changed | text.rlike(r"\S"))
            .select(*columns.values())
            .toDF(*columns)
        )

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping byte ranges (``doc_id``, ``start``, ``end``) that cover exactly the repeats.

        ``texts`` must have one row per ``doc_id``. Its ``text`` column may be binary.
        """
        with staging(texts.sparkSession, "repeats") as stage:
            anchors = stage(map_batches(texts, self._find_anchors, _ANCHOR_SCHEMA))
            periodic = anchors.where("stretch > 0").select(
                "doc_id", "start", expr("start + stretch").alias("end")
            )
            segment_specs = collect_list(
                struct("start", "size", "lead", "key", "n_parts")
            ).alias("wanted")
            requests = stage(
                self._in_buckets(anchors.drop("stretch"))
                .groupBy("doc_id")
                .agg(segment_specs)
            )
            segments = map_batches(
                texts.join(requests, "doc_id"), _read_segments, _SEGMENT_SCHEMA
            )
            return keep(
                reduce(DataFrame.union, self._sort_passes(segments, stage), periodic),
                "repeats",
            )

    def _in_buckets(self, segments: DataFrame) -> DataFrame:
        """Drop segments with a unique key and add ``n_parts``, the number of parts to split each bucket into."""
        key_counts = segments.groupBy("key").count().where("count > 1")
        n_parts = ceil(col("count") / self.bucket_size)
        return join_salted(
            segments, key_counts.select("key", n_parts.alias("n_parts")), "key"
        )

    def _sort_passes(self, segments: DataFrame, stage: Stage) -> Iterator[DataFrame]:
        n_leads = self.window - self._seed + 1
        while True:
            n_leads = -(-n_leads // _FAN_OUT)
            salted = segments.withColumn(
                "part", pmod(xxhash64("doc_id", "start"), "n_parts")
            )
            buckets = salted.repartition("key", "part").sortWithinPartitions(
                "key", "part"
            )
            results = stage(
                map_batches(
                    buckets, partial(self._sort_buckets, n_leads=n_leads), _MATCH_SCHEMA
                )
            )
            yield results.where("key IS NULL").select("doc_id", "start", "end")
            pending = results.where("key IS NOT NULL").drop("end")
            if pending.isEmpty():
                return
            segments = self._in_buckets(pending)

    def _cut(self, df: DataFrame, whole_characters: bool = False) -> DataFrame:
        matches = self.matches(df.select("doc_id", "text"))
        ranges = matches.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("ranges")
        )
        schema = f"{df.drop('text').schema.toDDL()}, {_SPAN_REMOVAL_SCHEMA}"
        remove_fn = partial(
            _remove_spans,
            widen=whole_characters,
            min_bytes=self.min_bytes,
            min_words=self.min_words,
        )
        return map_batches(df.join(ranges, "doc_id", "left"), remove_fn, schema)

    def _find_anchors(self, batches: Batches) -> Iterator[Columns]:
        segmenter = AnchorSegmenter(self.window, self._seed)
        for batch in slice_text_batches(batches):
            if chunks := list(segmenter.segments(Ragged.of_bytes(batch["text"]))):
                row_idx, *columns = map(np.concatenate, zip(*chunks))
                yield batch["doc_id"].take(row_idx), *columns

    def _sort_buckets(self, batches: Batches, n_leads: int) -> Iterator[Columns]:
        """Yield matches (null key) and the rekeyed segments of oversized buckets for the next pass."""
        for batch, batch_bounds in rebatch_by_group(batches, ["key", "part"]):
            for first, last in chunk_by_size(
                np.diff(batch_bounds) * self.window, SLICE_BYTES
            ):
                chunk = batch[batch_bounds[first] : batch_bounds[last]]
                doc_ids, starts, leads = (
                    chunk[name].to_numpy() for name in ("doc_id", "start", "lead")
                )
                bounds = batch_bounds[first : last + 1] - batch_bounds[first]
                before, after = compute_match_extents(
                    Ragged.of_bytes(chunk["data"]), leads, bounds, self.window
                )
                matched = np.flatnonzero(before + after)
                anchors = starts + leads
                yield doc_ids[matched], (anchors - before)[matched], (anchors + after)[
                    matched
                ], *[pa.nulls(len(matched))] * 3
                if refined := self._refine(
                    chunk.filter(chunk["n_parts"].to_numpy() > 1), n_leads
                ):
                    yield [list(values) for values in zip(*refined)]

    def _refine(self, segments: pa.RecordBatch, n_leads: int) -> list[tuple]:
        """Group windows by lead (anchor offset) into bins of ``n_leads``, keyed by the bytes all windows in a bin cover.

        Identical windows still get identical keys. Identical segments within a part have already been matched, so they
        are deduplicated before the next pass.
        """
        refined = {}
        columns = segments.select(
            ["doc_id", "start", "lead", "key", "part", "data"]
        ).to_pydict()
        for doc_id, start, lead, key, part, data in zip(*columns.values()):
            min_lead = lead - (len(data) - self.window)
            for low in range(min_lead - min_lead % n_leads, lead + 1, n_leads):
                high = min(low + n_leads - 1, self.window - self._seed)
                new_lead = min(lead, high)
                new_data = data[lead - new_lead : lead - low + self.window]
                if (key, part, new_lead, new_data) not in refined:
                    common_bytes = data[lead - low : lead - high + self.window]
                    new_key = xxhash.xxh3_64_intdigest(common_bytes, seed=low) - (
                        1 << 63
                    )
                    refined[key, part, new_lead, new_data] = (
                        doc_id,
                        start + lead - new_lead,
                        None,
                        new_lead,
                        new_key,
                        new_data,
                    )
        return list(refined.values())


def _read_segments(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        texts = Ragged.of_bytes(batch["text"])
        segment_specs = batch["wanted"].flatten()
        row_idx = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        for first, last in chunk_by_size(
            segment_specs.field("size").to_numpy(), 4 * SLICE_BYTES
        ):
            starts, sizes, *other_cols = segment_specs[first:last].flatten()
            data = _gather_slices(
                texts.values,
                texts.offsets[row_idx[first:last]] + starts.to_numpy(),
                sizes.to_numpy(),
            )
            yield batch["doc_id"].take(
                row_idx[first:last]
            ), starts, *other_cols, data.to_binary()


def _remove_spans(
    batches: Batches, widen: bool, min_bytes: int, min_words: int | None
) -> Iterator[Columns]:
    """Merge each text's ranges and remove the spans that meet ``min_bytes`` or ``min_words``.

    If ``widen`` is set, ranges are first expanded to UTF-8 character boundaries.
    """
    for batch in slice_text_batches(batches):
        texts = Ragged.of_bytes(batch["text"])
        row_idx = np.repeat(
            np.arange(len(batch)),
            batch["ranges"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            texts.offsets[row_idx] + field.to_numpy()
            for field in batch["ranges"].flatten().flatten()
        )
        if widen:
            is_continuation_byte = np.append(texts.values & 0xC0 == 0x80, False)
            is_continuation_byte[texts.offsets] = False
            for _ in range(3):
                starts, ends = (
                    starts - is_continuation_byte[starts],
                    ends + is_continuation_byte[ends],
                )

        # With starts and ends sorted independently, a start past the previous end begins a new span.
        # Sorting preserves the order of texts, so row indices stay aligned.
        starts, ends = np.sort(starts), np.sort(ends)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        row_idx, starts, ends = (
            row_idx[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )
        is_long = ends - starts >= min_bytes
        if min_words is not None:
            for i in np.flatnonzero(~is_long):
                is_long[i] = (
                    len(texts.values[starts[i] : ends[i]].tobytes().split())
                    >= min_words
                )
        row_idx, starts, ends = row_idx[is_long], starts[is_long], ends[is_long]
        span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [pos - texts.offsets[row_idx] for pos in (starts, ends)], ["start", "end"]
        )

        gap_starts = np.append(0, ends)
        kept_bytes = _gather_slices(
            texts.values, gap_starts, np.append(starts, len(texts.values)) - gap_starts
        ).values
        yield (
            *batch.drop_columns(["text", "ranges"]).columns,
            texts.lengths,
            pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
            Ragged(
                kept_bytes,
                texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ).to_binary(),
        )


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    view = memoryview(data)
    joined = b"".join(
        [
            view[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
    )
    return Ragged(np.frombuffer(joined, np.uint8), lengths_to_offsets(sizes))
