"""Analyze translation wording: detect added commentary, classify Korean register and extract words by script."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rlike,
    rtrim,
    substring,
    translate,
    when,
)

from pairloom.functions.multisets import bind, has_repeats
from pairloom.functions.ngrams import ngrams
from pairloom.functions.text import WHITESPACE, find_all, words

# Phrases that mark the start of a model's commentary on its translation.
COMMENTARY_MARKERS = ("translation note", "note:", "참고:")

# Precomposed Hangul syllables. They cycle through 28 final consonants, of which ㅂ has index 17.
HANGUL_CLASS = "가-힣"
FINAL_CONSONANTS = 28
FINAL_BIEUP = 17


def has_commentary(
    text: Column | str, markers: Sequence[str] = COMMENTARY_MARKERS
) -> Column:
    """Check whether the text contains a commentary marker, ignoring ASCII case. Return false for null."""
    return rlike(coalesce(text, lit("")), lit(_build_marker_pattern(markers)))


def without_commentary(
    text: Column, markers: Sequence[str] = COMMENTARY_MARKERS
) -> Column:
    """Truncate the text at the first marker, stripping any opening parentheses and whitespace just before it."""
    before_marker = regexp_replace(text, f"{_build_marker_pattern(markers)}(?s:.*)", "")
    return when(
        has_commentary(text, markers), rtrim(before_marker, lit("(" + WHITESPACE))
    ).otherwise(text)


def register(text: Column | str) -> Column:
    """Classify the register as 'polite', 'plain' or 'other' from the ending of the last run of Hangul.

    니다 and 니까 are polite only after a final ㅂ: 보입니다 is polite, 아니다 is plain.
    """

    def classify(ending: Column) -> Column:
        after_bieup = (F.ascii(ending) - ord("가")) % FINAL_CONSONANTS == FINAL_BIEUP
        is_polite = ending.endswith("요") | (
            substring(ending, 2, 2).isin("니다", "니까") & after_bieup
        )
        return (
            when(is_polite, "polite")
            .when(ending.endswith("다"), "plain")
            .otherwise("other")
        )

    last_syllables = reverse(
        regexp_extract(reverse(text), f"[{HANGUL_CLASS}]{{1,3}}", 0)
    )
    return bind(last_syllables, classify)


def has_korean(text: Column | str) -> Column:
    """Check whether the text contains a Hangul syllable. Return false for null."""
    return rlike(coalesce(text, lit("")), lit(f"[{HANGUL_CLASS}]"))


def has_repeated_phrase(text: Column | str, ngram_size: int = 3) -> Column:
    """Check whether any n-gram of ``ngram_size`` words repeats, which indicates a model stuck in a repetition loop."""
    return bind(
        bind(words(text), lambda tokens: ngrams(tokens, ngram_size)), has_repeats
    )


def extract_english_words(text: Column | str) -> Column:
    """Extract the distinct runs of ASCII letters, lowercased."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return array_distinct(find_all(lowercased, "[a-z]++"))


def extract_korean_words(text: Column | str) -> Column:
    """Extract the distinct runs of Hangul syllables."""
    return array_distinct(find_all(text, f"[{HANGUL_CLASS}]++"))


def _build_marker_pattern(markers: Sequence[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, markers))})" if markers else "(?!)"
