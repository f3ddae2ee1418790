"""Running NumPy code over a table in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairloom.llm.ragged import lengths_to_offsets, run_bounds

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Working arrays are tens of times as large as the text that they describe.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def map_batches(
    table: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``.

    Unless the session has a limit of its own on the bytes of an Arrow batch, it gets one that suits long texts.
    """
    settings = table.sparkSession.conf
    if settings.get(BATCH_BYTES_SETTING, None) is None:
        settings.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if len(batch)):
            arrays = [
                _as_array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.record_batch(arrays, schema=fields)

    run.__name__ = getattr(function, "func", function).__name__
    return table.mapInArrow(run, schema)


def map_texts(
    table: DataFrame,
    function: Callable[[pa.Array], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` by the columns that ``function`` makes of a slice of texts, one row for each."""
    others = table.drop("text").schema
    names = others.names

    def apply(batches: Batches) -> Iterator[Columns]:
        for rows in slice_text_batches(batches, limit):
            yield *rows.select(names).columns, *function(rows["text"])

    apply.__name__ = getattr(function, "func", function).__name__
    return map_batches(table, apply, f"{others.toDDL()}, {schema}")


def slice_text_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold ``limit`` bytes of ``text``, and at most one text more."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in chunk_by_size(sizes, limit):
            yield batch[start:stop]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a list of sizes into ranges that pass ``limit`` by their last member at most."""
    return pairwise(run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` so that no group is divided, and give the groups' bounds.

    The caller sees to it that every group is of bounded size.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        bounds = run_bounds(
            *(rows[key].to_numpy(zero_copy_only=False) for key in keys)
        )[:-1]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        rest = rows[bounds[-1] :]
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _as_array(column: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
