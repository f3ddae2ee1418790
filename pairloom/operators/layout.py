"""Execution tuning helpers for repartitioning, broadcasting and avoiding repeated expression evaluation."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    octet_length,
    struct,
    to_json,
)

BROADCAST_LIMIT_BYTES = 64 << 20
# Upper estimate of a lookup table's in-memory size relative to its compressed Parquet size.
DECOMPRESSION_FACTOR = 8
MIN_ROW_BYTES = 64

MIN_TASK_BYTES = 32 << 10

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = (1 << 63) - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def estimate_input_bytes(table: DataFrame) -> int | None:
    """Estimate the total size of a DataFrame's sources from plan statistics, or return None if it is unknown."""
    if table.isStreaming:
        return None
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return input_bytes if input_bytes < _UNKNOWN_SIZE else None


def get_heap_bytes_per_core(spark: SparkSession) -> int:
    """Return the JVM heap size per core, which is the share available to one task."""
    sc = spark.sparkContext
    conf = spark.sparkContext.getConf()
    # Despite its name, local-cluster mode runs tasks in separate executors.
    local_cluster = re.match(r"local-cluster\[[^,]+,\s*(\d+)", sc.master)
    if sc.master.startswith("local") and not local_cluster:
        heap = conf.get("spark.driver.memory", "1g")
        cores = sc.defaultParallelism
    else:
        heap = conf.get("spark.executor.memory", "1g")
        cores = int(
            conf.get("spark.executor.cores", local_cluster[1] if local_cluster else "1")
        )
    amount, unit = re.match(r"(\d+)([bkmgt]?)", heap.strip().lower()).groups()
    return int(amount) * 1024 ** "bkmgt".index(unit or "m") // cores


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup to free disk space. The files are not reused once a step is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition to increase parallelism when the input is too small to produce one scan partition per core.

    Use before operations that cost far more per row than a shuffle. Larger inputs, and those with at least one file
    per core, are returned unchanged.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(table)
    split_bytes = (
        table.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if (
        input_bytes is None
        or not MIN_TASK_BYTES < input_bytes < cores * split_bytes
        or len(table.inputFiles()) >= cores
    ):
        return table
    return table.repartition(min(cores, math.ceil(input_bytes / MIN_TASK_BYTES)))


def is_small(table: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether a lookup table is small enough to broadcast. Scans the data unless its source files are tiny."""
    input_bytes = estimate_input_bytes(table)
    if input_bytes is not None and input_bytes * DECOMPRESSION_FACTOR <= limit:
        return True
    serialized_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (serialized_bytes or 0) <= limit


def collect_if_small(
    table: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> pa.Table | None:
    """Collect a lookup table, or return None if it is too large. A row limit guards against highly compressed files."""
    if not is_small(table, limit):
        return None
    max_rows = limit // MIN_ROW_BYTES
    rows = table.limit(max_rows + 1).toArrow()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(
    table: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a small lookup table; otherwise return it unchanged for a shuffle join."""
    return broadcast(table) if is_small(table, limit) else table


def with_columns_once(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions only once, even if filtered on later.

    Predicate pushdown copies a projected expression into every filter pushed below the projection. Filters on a
    generator's output cannot be pushed down, so these columns are produced by a single-row generator.
    """
    values_struct = struct(*(column.alias(name) for name, column in columns.items()))
    inlined_df = table.select(
        *(name for name in table.columns if name not in columns),
        inline(array(values_struct)),
    )
    return inlined_df.select(*dict.fromkeys([*table.columns, *columns]))
