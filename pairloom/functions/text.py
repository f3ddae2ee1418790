"""Column expressions for cleaning and splitting plain text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collect_list,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    trim,
    when,
)

# Library-wide definition of whitespace: Unicode White_Space plus the separators U+001C-U+001F, as in Python.
# WHITESPACE lists the characters. WHITESPACE_CLASS is the body of a regex character class; it avoids ranges because
# Java would test each range in turn for every input character.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_CLASS = r"\p{Z}\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85"

# Placeholder for a missing source or target text in the processed splits.
MISSING_TEXT = "nan"

QuoteMode = Literal["keep", "ends", "all"]


def replace_all(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def strip_quotes(text: Column, mode: QuoteMode = "ends") -> Column:
    """Remove straight double quotes: leading and trailing (``ends``), everywhere (``all``) or none (``keep``)."""
    if mode == "keep":
        return text
    if mode == "ends":
        return btrim(text, lit('"'))
    if mode == "all":
        return replace_all(text, {'"': ""})
    raise ValueError(f"Unknown quote mode {mode!r}; use 'keep', 'ends' or 'all'.")


def cast_to_text(
    value: Column,
    missing_text: str | None = MISSING_TEXT,
    na_values: Sequence[str] = (),
) -> Column:
    """Cast to string, replacing nulls, empty strings and any of ``na_values`` with ``missing_text``."""
    text = value.cast("string")
    return when(~text.isin("", *na_values), text).otherwise(missing_text)


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space. Single spaces, by far the most common case, are not rewritten."""
    return regexp_replace(
        text, f"[{WHITESPACE_CLASS}](?:[{WHITESPACE_CLASS}]++|(?<! ))", " "
    )


def unify_quotes(text: Column | str) -> Column:
    """Replace curly double quotes with straight ones, leaving single quotes unchanged."""
    return replace_all(text, {"“": '"', "”": '"'})


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Collapse whitespace, normalize quotes and trim. Case and Unicode normalization form are preserved."""
    return trim(unify_quotes(collapse_whitespace(text)))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order, treating null text as empty."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text on whitespace. Null text yields an empty array."""
    return find_all(text, f"[^{WHITESPACE_CLASS}]++")


def sentences(text: Column | str) -> Column:
    """Split text into trimmed, non-empty sentences at newlines and after ``.?!`` followed by whitespace."""
    lines = regexp_replace(text, f"([.?!])[{WHITESPACE_CLASS}]", "$1\n")
    return find_all(lines, rf"[^{WHITESPACE_CLASS}](?:[^\n]*[^{WHITESPACE_CLASS}])?")


def concat_ordered(text: Column, *order: Column | str, separator: str = "") -> Column:
    """Aggregate a group's non-null strings by concatenating them in ascending ``order``."""
    parts = collect_list(struct(struct(*order).alias("order"), text.alias("piece")))
    return array_join(sort_array(parts)["piece"], separator)
