"""Tokenization and n-gram extraction for translation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    rlike,
    size,
    transform,
    when,
)

from pairloom.functions.text import WHITESPACE_CLASS, find_all, replace_all, words

# The standard "13a" tokenization for reporting BLEU (Post 2018): literal replacements, then four regex passes that
# add spaces around punctuation. Periods and commas between digits, and hyphens inside words, stay attached.
MARKUP_REPLACEMENTS = {
    "<skipped>": "",
    "-\n": "",
    "\n": " ",
    "&quot;": '"',
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
}
SYMBOL_CLASS = r"""!"#$%&()*+/:;<=>?@\[\\\]^_`{|}~"""
SPACING_PASSES = {
    f"([{SYMBOL_CLASS}])": " $1 ",
    "([^0-9])([.,])": "$1 $2 ",
    "([.,])([^0-9])": " $1 $2",
    "([0-9])(-)": "$1 $2 ",
}

# Fast path: one regex is equivalent unless the text contains markup or consecutive periods/commas before a digit.
_NEEDS_PASSES_PATTERN = r"(?=[-<&.,])(?:<skipped>|-\n|&[qalg]|[.,][.,][0-9])"
_TOKEN_PATTERN = f"(?:[^{WHITESPACE_CLASS}{SYMBOL_CLASS}.,-]++|(?<![0-9])-|(?<=[0-9])[.,](?=[0-9]))++|[^{WHITESPACE_CLASS}]"


def metric_tokens(text: Column | str) -> Column:
    """Tokenize text into words and punctuation, preserving case. Null or blank text yields an empty array."""
    spaced = concat(lit(" "), replace_all(text, MARKUP_REPLACEMENTS), lit(" "))
    for pattern, replacement in SPACING_PASSES.items():
        spaced = regexp_replace(spaced, pattern, replacement)
    return when(rlike(text, lit(_NEEDS_PASSES_PATTERN)), words(spaced)).otherwise(
        find_all(text, _TOKEN_PATTERN)
    )


def lowercase_tokens(tokens: Column | str) -> Column:
    return transform(tokens, lambda token: lower(token))


def ngrams(tokens: Column, n: int) -> Column:
    """Return space-joined n-grams. ``tokens`` is evaluated per n-gram, so pass a column reference, not an expression."""
    if n == 1:
        return tokens

    def build_ngram(first_token: Column, i: Column) -> Column:
        return concat(
            first_token,
            *(part for k in range(1, n) for part in (lit(" "), get(tokens, i + k))),
        )

    return transform(
        F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0))), build_ngram
    )
