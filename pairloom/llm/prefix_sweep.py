"""Match keys to their prefixes with a sort-merge range join, using only built-in DataFrame functions.

In byte order, all keys that start with a prefix sort between that prefix and the prefix followed by 0xFF, a byte that
never occurs in UTF-8. Any two such intervals are disjoint or nested, so the intervals open at any point of a sorted
sweep form a stack.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    inline,
    last,
    left,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from pairloom.operators.skew import get_shuffle_partitions

# Keys are range-partitioned at sampled quantiles. The boundaries only balance the tasks and do not affect the result.
RANGES_PER_PARTITION = 4
MAX_RANGES = 1 << 15
SAMPLES_PER_RANGE = 8
_BOUNDARY_KEY_CHARS = 96

_OPEN, _PROBE, _CLOSE = 1, 0, -1
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the values of all prefixes matching each probe's key, shortest prefix first.

    ``probes`` has a string ``key`` and a unique ``row``; it is read twice. ``prefixes`` has a unique string ``prefix``
    and a ``value``. Keys are salted with a hash of ``row``, so a hot key can span as many ranges as it needs.
    Each prefix is replicated only to the ranges that its interval overlaps; neither side is broadcast.
    """
    boundaries = _compute_range_boundaries(probes)
    start = col("prefix")
    end = concat(col("prefix").cast("binary"), lit(b"\xff")).cast("string")
    overlapping_ranges = sequence(
        _find_range_index(start, lit(_LEAST), boundaries),
        _find_range_index(end, lit(_GREATEST), boundaries),
    )
    endpoints = [
        struct(key.alias("key"), lit(step).alias("_step"))
        for key, step in ((start, _OPEN), (end, _CLOSE))
    ]
    events = prefixes.withColumn("_range", explode(overlapping_ranges))
    events = events.select(
        "_range", col("value").alias("_value"), inline(array(*endpoints))
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy("key", desc("_step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("_step").over(running_window)
    max_height = (
        events.select(height.alias("height")).agg(F.max("height")).first()[0] or 1
    )
    # Level n of the stack holds the interval that most recently raised the stack's height to n.
    levels = [
        last(
            when((col("_step") == _OPEN) & (col("_height") == level), col("_value")),
            True,
        ).over(running_window)
        for level in range(1, max_height + 1)
    ]
    probe_events = probes.withColumns(
        {
            "_range": _find_range_index(col("key"), xxhash64("row"), boundaries),
            "_step": lit(_PROBE),
        }
    )
    return (
        probe_events.unionByName(events, allowMissingColumns=True)
        .withColumn("_height", height)
        .withColumn("stack", F.slice(array(*levels), 1, col("_height").cast("int")))
        .where(col("_step") == _PROBE)
        .select(*probes.columns, "stack")
    )


def _sort_position(key: Column, tiebreaker: Column) -> Column:
    return struct(
        left(key, lit(_BOUNDARY_KEY_CHARS)).alias("key"),
        tiebreaker.cast("long").alias("tie"),
    )


def _compute_range_boundaries(probes: DataFrame) -> Column:
    """Sample the probes and return the range start boundaries as a constant array column."""
    n_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(probes.sparkSession), MAX_RANGES
    )
    n_samples = n_ranges * SAMPLES_PER_RANGE
    sample = probes.sample(min(1.0, n_samples / max(probes.count(), 1)), seed=0).limit(
        2 * n_samples
    )
    positions = sorted(
        row[0]
        for row in sample.select(_sort_position(col("key"), xxhash64("row"))).collect()
    )
    boundaries = [
        position.asDict()
        for position in positions[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    ]
    return from_json(lit(json.dumps(boundaries)), "array<struct<key string, tie long>>")


def _find_range_index(key: Column, tiebreaker: Column, boundaries: Column) -> Column:
    """Count the boundaries at or before a sort position using binary search."""
    steps = lit([1 << bit for bit in reversed(range(MAX_RANGES.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= _sort_position(key, tiebreaker),
            index + step,
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
