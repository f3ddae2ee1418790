"""Parse CSV text (RFC 4180) into records and fields.

``from_csv`` expects a single record and a fixed column order for all rows. An input file contains many records and
defines its own column order, and records with the wrong field count must be detected. All regex repetition is
possessive, so long fields cannot overflow the stack.

A quote opens a quoted field only at the start of a field; elsewhere it is a literal character, as is a lone CR. A
quoted field spans multiple lines only if the next unescaped quote is followed by a comma or a line ending and occurs
within ``MAX_SPAN`` characters. Otherwise the opening quote is also treated as a literal and the record ends at the
end of the line, so an unclosed quote does not consume subsequent records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    from_csv,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    when,
)

from pairloom.functions.text import find_all, replace_all

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Maximum number of characters in a quoted field after its first line break.
MAX_SPAN = 1 << 24

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_CLOSING_QUOTE = r'"(?=,|\r?\n|\r?\z)'


def split_csv_records(content: Column) -> Column:
    """Split file content into raw records, including the header and skipping empty lines."""
    continuation_pattern = rf'\n(?:[^"]|""){{0,{MAX_SPAN}}}+{_CLOSING_QUOTE}'
    field_pattern = rf'(?:"(?:[^"\n]++|"")*+(?:"|{continuation_pattern}))?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
    body = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    return array_remove(find_all(body, f"{field_pattern}(?:,{field_pattern})*+"), "")


def extract_before_unescaped_quote(line: Column) -> Column:
    """Return the raw text before the first unescaped quote, i.e. the part that would continue an open quoted field."""
    return when(
        line.contains('"'), regexp_extract(line, rf"\A{_QUOTED_CONTENT}", 0)
    ).otherwise(line)


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line's first unescaped quote is a valid closing quote."""
    return line.rlike(rf"\A{_QUOTED_CONTENT}{_CLOSING_QUOTE}")


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a quoted field is still open at the end of the line."""
    closed_field_pattern = rf'(?:{_QUOTED_FIELD}|(?!"))[^,]*+'
    text = concat(lit('"'), line) if starts_inside else line
    is_closed = text.rlike(rf"\A{closed_field_pattern}(?:,{closed_field_pattern})*+\z")
    return when(line.contains('"'), ~is_closed).otherwise(starts_inside)


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes. Return null for a null record."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(f"((?:{_QUOTED_FIELD})?+[^,]*+),"), 1
    )


def parse_csv_field(field: Column, keep_empty: bool = False) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted and ``keep_empty`` is set."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    is_null = field == "" if keep_empty else field.isin("", '""')
    return (
        when(is_null, None)
        .when(is_quoted, unescape_quotes(substring(field, 2, length(field) - 2)))
        .otherwise(field)
    )


def parse_typed_value(text: Column, kind: str) -> Column:
    """Parse a string as the SQL type ``kind``, returning null if it is invalid.

    Accepts ``12.0`` as an integer and ``[1, 2]`` as an array, since DataFrame libraries write integer columns with
    nulls and lists that way. Timestamps without a time zone are parsed as UTC, regardless of the session time zone.
    """
    if kind.startswith("array"):
        return from_json(text, kind)
    if kind in ("tinyint", "smallint", "int", "bigint"):
        return regexp_replace(text, r"\.0+\z", "").try_cast(kind)
    if kind == "timestamp":
        return when(
            isnotnull(text.try_cast(kind)),
            from_csv(text, "time timestamp", {"timeZone": "UTC"})["time"],
        )
    return text.try_cast(kind)


def unescape_quotes(text: Column | str) -> Column:
    """Unescape doubled quotes in the content of a quoted field."""
    return replace_all(text, {'""': '"'})
