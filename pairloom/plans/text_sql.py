"""DuckDB expressions shared by the ``*_sql`` modules, independent of the library's Spark code."""

WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

LATEST_OUTPUTS = """
SELECT * FROM system_outputs
QUALIFY row_number() OVER (PARTITION BY pair_id, system ORDER BY finished_at DESC, output_id DESC) = 1
"""


def filled(text: str) -> str:
    return f"coalesce(nullif({text}, ''), 'nan')"


def collapsed(text: str) -> str:
    return f"regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g')"


def straight_quotes(text: str) -> str:
    return f"""regexp_replace({text}, '[“”]', '"', 'g')"""


def stripped(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalized(text: str) -> str:
    return stripped(straight_quotes(collapsed(text)))


def split_words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE_CHARS}]+')"


def tokens(text: str) -> str:
    """Build a SQL expression that applies 13a tokenisation to ``text``."""
    text = f"replace(replace(replace({text}, '<skipped>', ''), '-' || chr(10), ''), chr(10), ' ')"
    text = f"""replace(replace(replace(replace({text}, '&quot;', '"'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>')"""
    text = rf"regexp_replace(' ' || {text} || ' ', '([^[:^punct:]'',.-])', ' \1 ', 'g')"
    text = rf"regexp_replace({text}, '([^0-9])([.,])', '\1 \2 ', 'g')"
    text = rf"regexp_replace({text}, '([.,])([^0-9])', ' \1 \2', 'g')"
    return split_words(rf"regexp_replace({text}, '([0-9])-', '\1 - ', 'g')")


def lower_tokens(text: str) -> str:
    return f"list_transform({tokens(text)}, lambda token: lower(token))"
