"""Split CSV files of any size into records in parallel, even when quoted fields contain line breaks.

Spark splits a file into blocks of whole lines, and each task processes its blocks in segments (the ``stretch``
column). Whether a segment starts inside a quoted field depends on the rest of the file, so the task splits it for both
cases and saves the fragments with a summary. Two passes over the summaries resolve the quote state: a backward pass
checks whether a quote left open by a segment is ever closed, and a forward pass propagates that state and the record
numbers.

The files are read once, and only the few records that cross a segment boundary are shuffled. A bzip2 file is splittable
like an uncompressed one. A gzip file can only be decompressed from the start, so one task processes all its segments.

Bytes that are invalid in a file's encoding never shift a record boundary. They remain in the record as invalid UTF-8,
so that downstream readers can reject exactly the affected records.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    struct,
    substring,
    when,
    xxhash64,
)

from pairloom.functions import csv_text
from pairloom.functions.text import concat_ordered
from pairloom.operators.layout import broadcast_if_small
from pairloom.sources.folders import depth, make_unique_path, store

MAX_SEGMENT_BYTES = 16 << 20
UTF_8 = "utf-8"
CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
# Rejection reasons: a record's field count differs from the header's, or its bytes are invalid in the file's encoding.
RAGGED, UNDECODABLE = "ragged", "undecodable"

_BLANK_LINES = ("", "\r")
_SEGMENT_KEY = ["file_id", "block", "stretch"]
_LINE_STATE_COLUMNS = ["line", "is_blank", "lead", "closes", "opens", "reopens"]
_FRAGMENT_SCHEMA = (
    "stretch int, place int, piece binary, n_outside int, n_inside int, partial_outside boolean, "
    "partial_inside boolean, summary struct<lead long, closes boolean, opens boolean, reopens boolean>"
)
_QUOTE_SUMMARY_TYPE = pa.struct(
    {
        "lead": pa.int64(),
        "closes": pa.bool_(),
        "opens": pa.bool_(),
        "reopens": pa.bool_(),
    }
)


@dataclass(frozen=True)
class CsvFiles:
    """CSV files under ``root``. ``paths`` maps each split name to a relative file path, directory or glob pattern."""

    spark: SparkSession
    root: str
    paths: Mapping[str, str]
    name_pattern: str = "*"
    encoding: str = UTF_8

    def listing(self) -> DataFrame:
        """Return the ``file_id``, ``split`` and ``path`` of every file, including empty ones.

        The id is a hash of the split and the path relative to ``root``, so it is stable when that directory moves.
        """
        files = [
            {"split": split, "path": path}
            for split in self.paths
            for path in self._text(split).inputFiles()
        ]
        table = pa.Table.from_pylist(
            files, pa.schema({"split": pa.string(), "path": pa.string()})
        )
        return self.spark.createDataFrame(table).select(
            self._file_id(col("split"), "path"), "split", "path"
        )

    def records(self, folder: str | None = None) -> DataFrame:
        """Apply ``split_records`` to all files, saving its output under ``folder`` (default: the shared directory)."""
        scans = {split: self._text(split) for split in self.paths}
        line_dfs = [
            select_lines(scans[split], self._file_id(lit(split), "_metadata.file_path"))
            for split in scans
        ]
        empty_df = self.spark.createDataFrame(
            [], "file_id long, block long, line string"
        ).limit(0)
        lines = reduce(DataFrame.unionByName, line_dfs, empty_df)
        return split_records(
            lines, make_unique_path(self.spark, "csv-records", folder), self.encoding
        )

    def _text(self, split: str) -> DataFrame:
        return self.spark.read.text(
            f"{self.root}/{self.paths[split]}",
            lineSep="\n",
            pathGlobFilter=self.name_pattern,
        )

    def _file_id(self, split: Column, path: str) -> Column:
        root_pattern = (
            rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth(self.spark, self.root)}}}"
        )
        return xxhash64(split, regexp_replace(path, root_pattern, "")).alias("file_id")


def select_lines(text: DataFrame, file_id: Column, *extra_cols: Column) -> DataFrame:
    """Project a text scan to the input schema of ``split_records``. ``extra_cols`` must be constant within a file."""
    block = col("_metadata.file_block_start").alias("block")
    return text.select(
        file_id.alias("file_id"), block, col("value").alias("line"), *extra_cols
    )


def as_utf8(line: Column, encoding: str) -> Column:
    """Transcode a line from ``encoding`` to UTF-8. The result is valid if and only if the input was valid."""
    if codecs.lookup(encoding).name in (UTF_8, "utf-8-sig"):
        return line
    if "\n".encode(encoding) != b"\n":
        raise ValueError(
            f"A file in {encoding} cannot be split at its line ends; convert it to UTF-8 first."
        )

    @arrow_udf("binary")
    def transcode(lines: pa.Array) -> pa.Array:
        decoded_lines = (
            raw.decode(encoding, "surrogateescape") for raw in lines.to_pylist()
        )
        return pa.array(
            [text.encode(errors="surrogatepass") for text in decoded_lines], pa.binary()
        )

    return transcode(line.cast("binary")).cast("string")


def split_records(lines: DataFrame, folder: str, encoding: str = UTF_8) -> DataFrame:
    """Return the ``file_id``, ``record_no`` (0 for the header) and raw text of each ``record``, skipping blank lines.

    ``lines`` must come directly from ``select_lines``; its extra columns are preserved. The result is backed by files
    in ``folder``.
    """
    extra_cols = [
        name for name in lines.columns if name not in ("file_id", "block", "line")
    ]
    fragments = store(
        _pieces(lines.withColumn("line", as_utf8(col("line"), encoding))),
        f"{folder}/pieces",
    )
    start_states = store(
        _starts(fragments.where("summary IS NOT NULL")), f"{folder}/starts"
    )
    numbered = fragments.join(
        broadcast_if_small(start_states), _SEGMENT_KEY
    ).withColumns(
        {
            "record_no": expr("n_earlier + if(starts_inside, n_inside, n_outside) - 1"),
            "is_partial": expr("if(starts_inside, partial_inside, partial_outside)"),
            "record": col("piece").cast("string"),
        }
    )
    record = col("record")
    complete = numbered.where(~col("is_partial") & ~record.isin(*_BLANK_LINES))
    merged_text = concat_ordered(record, "block", "stretch", "place", separator="\n")
    merged = (
        numbered.where("is_partial")
        .groupBy("file_id", "record_no", *extra_cols)
        .agg(merged_text.alias("record"))
    )
    without_last_byte = substring(
        record.cast("binary"), 1, octet_length(record) - 1
    ).cast("string")
    without_trailing_cr = when(record.endswith("\r"), without_last_byte).otherwise(
        record
    )
    return (
        complete.select(*merged.columns)
        .union(merged)
        .withColumn("record", without_trailing_cr)
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Annotate each line with its quote state transitions, and split segments into fragments without a shuffle.

    ``lead`` is the number of characters that a line adds to an open field. The quote flags are null unless the line
    has an unescaped quote. ``closes`` indicates whether that quote closes the field. ``opens`` and ``reopens`` indicate
    whether the line leaves a new field open when it starts outside or inside quotes, respectively.
    """
    line = col("legible")
    max_span = csv_text.MAX_SPAN
    has_quote = octet_length("lead") < octet_length(line)
    annotated = (
        lines.withColumn("legible", make_valid_utf8("line"))
        .withColumn("lead", csv_text.extract_before_unescaped_quote(line))
        .withColumn("closes", when(has_quote, csv_text.closes_quoted_field(line)))
        .withColumns(
            {
                "opens": when(
                    has_quote, csv_text.ends_inside_quotes(line, starts_inside=False)
                ),
                "reopens": when(
                    col("closes"), csv_text.ends_inside_quotes(line, starts_inside=True)
                ),
                "lead": length(csv_text.unescape_quotes("lead"))
                + when(has_quote, 0).otherwise(1),
                "is_blank": line.isin(*_BLANK_LINES),
                "line": col("line").cast("binary"),
            }
        )
        .drop("legible")
    )

    def split_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_no, segment in enumerate(_build_segments(batches)):
            yield _cut(segment, segment_no, max_span)

    return annotated.mapInArrow(
        split_segments,
        f"{annotated.drop(*_LINE_STATE_COLUMNS).schema.toNullable().toDDL()}, {_FRAGMENT_SCHEMA}",
    )


def _build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the lines of each block into segments.

    A segment either has an unescaped quote in its last line or has none at all, so only its end depends on later input.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int, int], pa.RecordBatch]]:
        n_bytes = 0
        for batch in filter(len, batches):
            file_ids = batch["file_id"].to_numpy()
            blocks = batch["block"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (blocks[1:] != blocks[:-1])
                )
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield (
                    file_ids[start],
                    blocks[start],
                    n_bytes // MAX_SEGMENT_BYTES,
                ), batch[start:stop]
            n_bytes += batch.nbytes

    for _, slices in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        lines = pa.concat_batches([batch_slice for _, batch_slice in slices])
        end = (
            np.flatnonzero(_to_bool_array(lines["closes"].is_valid())).max(initial=-1)
            + 1
        )
        yield from filter(len, (lines[:end], lines[end:]))


def _cut(lines: pa.RecordBatch, segment_no: int, max_span: int) -> pa.RecordBatch:
    """Split a segment into fragments, merging lines that belong to the same record under both initial quote states.

    For each initial state, a fragment stores the running count of records started and whether it is a partial record.
    The last fragment also stores the segment summary.
    """
    closes, opens, reopens, is_blank = (
        _to_bool_array(lines[name])
        for name in ("closes", "opens", "reopens", "is_blank")
    )
    quote_indices = np.flatnonzero(_to_bool_array(lines["closes"].is_valid()))
    offsets = np.cumsum(lines["lead"].to_numpy())
    can_close = closes[quote_indices] & (
        np.diff(offsets[quote_indices], prepend=0) <= max_span
    )
    can_continue = np.append(can_close[1:], True)[: len(quote_indices)]
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    from_outside[quote_indices] = opens[quote_indices] & can_continue
    from_inside[quote_indices] = (
        np.where(can_close, reopens[quote_indices], opens[quote_indices]) & can_continue
    )
    states = {
        "outside": _compute_quote_states(from_outside, from_inside, False),
        "inside": _compute_quote_states(from_outside, from_inside, True),
    }

    starts = np.flatnonzero(~(states["outside"] & states["inside"])[:-1])
    bounds = np.append(starts, len(lines))
    fragment_indices = np.arange(len(starts), dtype=np.int32)
    fragment_lines = pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), lines["line"].cast(pa.binary())
    )
    summary = {
        "lead": offsets[quote_indices[0] if len(quote_indices) else -1],
        "closes": closes[quote_indices[0]] if len(quote_indices) else None,
        "opens": states["outside"][-1],
        "reopens": states["inside"][-1],
    }
    passthrough = lines.drop_columns(_LINE_STATE_COLUMNS).take(starts)
    columns = {
        **dict(zip(passthrough.column_names, passthrough.columns)),
        "stretch": np.full(len(starts), segment_no, np.int32),
        "place": fragment_indices,
        "piece": pc.binary_join(fragment_lines, pa.scalar(b"\n")),
        **{
            f"n_{name}": np.cumsum(~inside[:-1] & ~is_blank, dtype=np.int32)[starts]
            for name, inside in states.items()
        },
        **{
            f"partial_{name}": inside[starts] | inside[bounds[1:]]
            for name, inside in states.items()
        },
        "summary": pa.concat_arrays(
            [
                pa.nulls(len(starts) - 1, _QUOTE_SUMMARY_TYPE),
                pa.array([summary], _QUOTE_SUMMARY_TYPE),
            ]
        ),
    }
    return pa.record_batch(columns)


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, start: bool
) -> np.ndarray:
    """Return whether the parser is inside quotes before each line and after the last one.

    Each line preserves, flips or forces the state, so the current state is the last forced value, inverted once for
    each subsequent flip.
    """
    is_flipped = np.cumsum(from_outside & ~from_inside) % 2 == 1
    last_forced = np.maximum.accumulate(
        np.arange(1, len(is_flipped) + 1) * (from_outside == from_inside)
    )
    return np.append(
        start, np.append(start, from_outside != is_flipped)[last_forced] != is_flipped
    )


def _to_bool_array(column: pa.Array) -> np.ndarray:
    return column.fill_null(False).to_numpy(zero_copy_only=False)


def _starts(last_fragments: DataFrame) -> DataFrame:
    """Compute whether each segment ``starts_inside`` a quoted field, and how many records in its file start before it.

    This applies the line-level rules of ``_cut`` and ``_compute_quote_states`` to whole segments.
    """
    file_window = Window.partitionBy("file_id")
    running = file_window.orderBy("block", "stretch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lookahead = file_window.orderBy(desc("block"), desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_quote = isnotnull("closes")
    is_flipped = col("is_flipped")
    within_max_span = col("next_quote.reach") - col("reach") <= csv_text.MAX_SPAN
    can_continue = ~has_quote | coalesce(
        col("next_quote.closes") & within_max_span, lit(False)
    )
    from_outside = col("opens") & can_continue
    from_inside = col("reopens") & can_continue
    forced = last(
        when(from_outside == from_inside, from_outside != is_flipped), ignorenulls=True
    ).over(running)
    n_records = expr("if(starts_inside, n_inside, n_outside)")
    return (
        last_fragments.select(*_SEGMENT_KEY, "n_outside", "n_inside", "summary.*")
        .withColumn("reach", F.sum("lead").over(running))
        .withColumn(
            "next_quote",
            last(when(has_quote, struct("closes", "reach")), ignorenulls=True).over(
                lookahead
            ),
        )
        .withColumn(
            "is_flipped", count_if(from_outside & ~from_inside).over(running) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(forced, lit(False)) != is_flipped)
        .withColumn(
            "starts_inside",
            lag("ends_inside", 1, False).over(file_window.orderBy("block", "stretch")),
        )
        .select(
            *_SEGMENT_KEY,
            "starts_inside",
            (F.sum(n_records).over(running) - n_records).alias("n_earlier"),
        )
    )
