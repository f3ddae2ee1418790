"""Extract and compare numbers and measurement units, which a medical translation must preserve exactly."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    get,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from pairloom.functions.multisets import bind
from pairloom.functions.text import find_all, replace_all

NUMBER_PATTERN = "[0-9]++(?:[.,][0-9]++)*+"
UNITS = ("%", "mm", "cm", "m", "mcg", "mg", "g", "kg", "mL", "ml", "L", "mmHg")


def numbers(text: Column | str) -> Column:
    """Extract numbers as a sorted array of strings, removing thousands separators and keeping duplicates."""
    return _sorted_matches(text, NUMBER_PATTERN)


def quantities(text: Column | str, units: Sequence[str] = UNITS) -> Column:
    """Like ``numbers``, but append each number's unit if present: '1,200 mg' becomes '1200mg'."""
    unit_patterns = (
        re.escape(unit) + ("(?![A-Za-z])" if unit[-1].isalpha() else "")
        for unit in _sort_by_length_desc(units)
    )
    return _sorted_matches(
        text, f"{NUMBER_PATTERN}(?: *+(?:{'|'.join(unit_patterns)}))?"
    )


def has_number_mismatch(source: Column | str, translation: Column | str) -> Column:
    """Check whether the translation changed, dropped or added a number."""
    return numbers(source) != numbers(translation)


def extract_unit_pairs(
    source: Column | str, translation: Column | str, units: Sequence[str] = UNITS
) -> Column:
    """Return (source_unit, translated_unit) for each number that occurs exactly once in each text.

    After sorting the combined quantities by (number, is_translated), such a number forms a run of exactly two
    elements: one from the source, then one from the translation.
    """

    def parse_quantities(text: Column | str, is_translated: bool) -> Column:
        def to_struct(quantity: Column) -> Column:
            number, unit = (
                regexp_extract(quantity, f"({NUMBER_PATTERN})(.*)", group)
                for group in (1, 2)
            )
            return struct(
                number.alias("number"),
                lit(is_translated).alias("is_translated"),
                unit.alias("unit"),
            )

        return transform(quantities(text, units), to_struct)

    def get_pair_at(items: Column, first: Column, i: Column) -> Column:
        before, second, after = (get(items, i + offset) for offset in (-1, 1, 2))
        same_number = first["number"].eqNullSafe
        is_run_of_two = (
            same_number(second["number"])
            & ~same_number(before["number"])
            & ~same_number(after["number"])
        )
        pair = struct(
            first["unit"].alias("source_unit"), second["unit"].alias("translated_unit")
        )
        return when(
            is_run_of_two & (first["is_translated"] != second["is_translated"]), pair
        )

    sorted_quantities = sort_array(
        concat(parse_quantities(source, False), parse_quantities(translation, True))
    )
    return array_compact(
        bind(
            sorted_quantities,
            lambda items: transform(items, lambda x, i: get_pair_at(items, x, i)),
        )
    )


def _sorted_matches(text: Column | str, pattern: str) -> Column:
    return sort_array(
        transform(
            find_all(text, pattern),
            lambda match: replace_all(match, {",": "", " ": ""}),
        )
    )


def _sort_by_length_desc(units: Sequence[str]) -> list[str]:
    return sorted(units, key=len, reverse=True)
