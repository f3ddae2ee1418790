"""Row-level multiset operations on arrays of words.

Spark's set functions drop duplicates, and counting each word with a linear scan is quadratic in the text length.
These functions sort or hash instead, so the per-word cost is about the same for a full report as for a sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

# Separates an item from its occurrence number. Words and n-grams never contain a newline.
_OCCURRENCE_SEPARATOR = "\n"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a higher-order function."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def item_counts(items: Column | str) -> Column:
    """Count each distinct item, returning an array of (item, count) structs in ascending item order."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_items,
                lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
            )
        )
        return bind(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(sorted_items, end, get(ends, i - 1))
            ),
        )

    def encode_run(sorted_items: Column, end: Column, prev_end: Column) -> Column:
        return struct(
            get(sorted_items, end).alias("item"),
            (end - coalesce(prev_end, lit(-1))).alias("count"),
        )

    return bind(sort_array(items), run_length_encode)


def has_repeats(items: Column) -> Column:
    return size(array_distinct(items)) < size(items)


def multiset_intersection(left: Column, right: Column) -> Column:
    """Return the multiset intersection, keeping each item min(left count, right count) times.

    Computed as the set intersection plus the duplicate occurrences (second, third, ...) common to both arrays.
    """
    numbered_duplicates = transform(array(left, right), _number_duplicates)
    common = bind(
        numbered_duplicates,
        lambda arrays: array_intersect(get(arrays, 0), get(arrays, 1)),
    )
    common_duplicates = transform(
        common, lambda item: substring_index(item, _OCCURRENCE_SEPARATOR, 1)
    )
    extra_occurrences = when(
        has_repeats(right) & has_repeats(left), common_duplicates
    ).otherwise(array())
    return concat(array_intersect(left, right), extra_occurrences)


def _number_duplicates(items: Column) -> Column:
    """Return each item's occurrences after the first, suffixed with 1, 2, ... to make them unique."""

    def number_occurrences(entry: Column) -> Column:
        numbers = sequence(lit(1), entry["count"])
        return transform(
            numbers,
            lambda number: concat_ws(_OCCURRENCE_SEPARATOR, entry["item"], number),
        )

    def drop_first_occurrences(sorted_items: Column) -> Column:
        return F.filter(sorted_items, lambda item, i: item == get(sorted_items, i - 1))

    duplicates = bind(sort_array(items), drop_first_occurrences)
    return flatten(transform(item_counts(duplicates), number_occurrences))
