"""Test column functions against hand-computed results and pure Python equivalents."""

import re
import sys
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from pairloom.functions import (
    multisets,
    ngrams,
    prompts,
    quantities,
    text,
    times,
    token_ids,
    wording,
)
from tests.support import evaluate_column_function

few_examples = settings(max_examples=8, deadline=None, database=None)


def text_batches(fragments):
    """Return a strategy for batches of strings built from ``fragments``. Each example runs as one Spark job."""
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=12).map("".join),
        min_size=40,
        max_size=40,
    )


def test_whitespace_definition_matches_python(spark):
    all_chars = "x".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    )
    assert evaluate_column_function(spark, text.collapse_whitespace, [all_chars]) == [
        re.sub(r"\s+", " ", all_chars)
    ]
    assert evaluate_column_function(spark, text.words, [all_chars]) == [
        all_chars.split()
    ]
    assert evaluate_column_function(
        spark, text.strip_whitespace, [f"{text.WHITESPACE}a\nb{text.WHITESPACE}"]
    ) == ["a\nb"]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("keep", '""a "b" c"'), ("ends", 'a "b" c'), ("all", "a b c")],
)
def test_quote_modes(spark, mode, expected):
    assert evaluate_column_function(
        spark, lambda t: text.strip_quotes(t, mode), ['""a "b" c"', None]
    ) == [expected, None]


def test_unknown_quote_mode_raises(spark):
    with pytest.raises(ValueError, match="quote mode"):
        text.strip_quotes(col("input"), "some")


def test_cast_to_text_accepts_non_string_types(spark):
    assert evaluate_column_function(spark, text.cast_to_text, [7, None], "int") == [
        "7",
        "nan",
    ]
    assert evaluate_column_function(
        spark, lambda t: text.cast_to_text(t, None), ["", " ", "NA"]
    ) == [None, " ", "NA"]


def test_metric_tokens_match_expected_tokenization(spark):
    cases = {
        "Dose 2.5 mg, 3-4 times (oral).": "Dose 2.5 mg , 3 - 4 times ( oral ) .",
        "patient's X-ray": "patient's X-ray",
        "결절이 보인다.": "결절이 보인다 .",
        "a..1": "a . .1",
        "&amp;lt;b&amp;quot; in-\nside<skipped>": "< b & quot ; inside",
        "": "",
        None: "",
    }
    assert evaluate_column_function(spark, ngrams.metric_tokens, list(cases)) == [
        tokens.split() for tokens in cases.values()
    ]


@pytest.mark.parametrize(
    ("n", "expected"),
    [(1, ["a", "b", "c"]), (2, ["a b", "b c"]), (3, ["a b c"]), (4, [])],
)
def test_ngrams(spark, n, expected):
    assert evaluate_column_function(
        spark, lambda t: ngrams.ngrams(t, n), [["a", "b", "c"], []], "array<string>"
    ) == [expected, []]


@few_examples
@given(text_batches("aab폐c"), text_batches("abb폐d"))
def test_multisets_match_python_counter(spark, left_texts, right_texts):
    def intersect_and_count(pair):
        return struct(
            multisets.multiset_intersection(pair[0], pair[1]),
            multisets.item_counts(pair[0]),
        )

    results = evaluate_column_function(
        spark,
        intersect_and_count,
        [[list(a), list(b)] for a, b in zip(left_texts, right_texts)],
        "array<array<string>>",
    )
    for left, right, (intersection, counts) in zip(left_texts, right_texts, results):
        assert Counter(intersection) == Counter(left) & Counter(right)
        assert [tuple(entry) for entry in counts] == sorted(Counter(left).items())


def test_attention_mask_distinguishes_eos_token_from_padding(spark):
    def pad_and_mask(ids):
        return array(
            token_ids.pad_tokens(token_ids.truncate_tokens(ids, 4), 4, 9),
            token_ids.attention_mask(ids, 4),
        )

    assert evaluate_column_function(
        spark, pad_and_mask, [[1, 2, 3, 4, 5], [1, 9], [], None], "array<bigint>"
    ) == [
        [[1, 2, 3, 4], [1, 1, 1, 1]],
        [[1, 9, 9, 9], [1, 1, 0, 0]],
        [[9, 9, 9, 9], [0, 0, 0, 0]],
        [None, None],
    ]


def test_stop_tokens_in_prompt_do_not_truncate_completion(spark):
    def extract_completion(ids):
        return token_ids.truncate_at_stop_token(
            token_ids.drop_prompt_tokens(ids, lit(3)), [0, 9]
        )

    sequences = [[5, 9, 6, 7, 7, 9, 8, 0], [5, 9, 6, 0], [5, 9, 6, 7], [5], None]
    assert evaluate_column_function(
        spark, extract_completion, sequences, "array<bigint>"
    ) == [[7, 7], [], [7], [], None]


def test_templates_substitute_values_literally(spark):
    rendered = evaluate_column_function(
        spark,
        lambda _: prompts.fill_template("{{x}} {value}!"),
        ["{value} %s $1 \\", None],
    )
    assert rendered == ["{x} {value} %s $1 \\!", None]
    assert prompts.get_template_prefix(prompts.TRAINING_TEMPLATE, "output").endswith(
        "{input} </source_text>"
    )


def test_extracts_quantities(spark):
    cases = {
        "A 5 mm nodule, 2 views": ["2", "5mm"],
        "1,200 mg, 1.5.2mL": ["1.5.2mL", "1200mg"],
        "3 months, 4 mmHg, 5 mmol, 6%of, 7\tg, -8m폐": [
            "3",
            "4mmHg",
            "5",
            "6%",
            "7",
            "8m",
        ],
        None: [],
    }
    assert evaluate_column_function(spark, quantities.quantities, list(cases)) == list(
        cases.values()
    )
    assert evaluate_column_function(
        spark, lambda t: quantities.quantities(t, ["mg", "mg/dL"]), ["9 mg/dL, 1 cm"]
    ) == [["1", "9mg/dL"]]


def test_classifies_korean_speech_register(spark):
    cases = {
        "보입니다.": "polite",
        "합니까? OK 🙂": "polite",
        "보여요": "polite",
        "보인다.": "plain",
        "아니다": "plain",
        "없니다": "plain",
        "합 니다": "plain",
        "보입니다. 결절": "other",
        "no Korean": "other",
        None: "other",
    }
    assert evaluate_column_function(spark, wording.register, list(cases)) == list(
        cases.values()
    )


def test_commentary_is_stripped_from_first_marker(spark):
    cases = {
        "폐다. \n((Translation NOTE: a\nb": "폐다.",
        " a 참고: b note: c": " a",
        "denote: x": "de",
        "Note: x": "",
        "nothing ( ": "nothing ( ",
        None: None,
    }
    assert evaluate_column_function(
        spark, wording.without_commentary, list(cases)
    ) == list(cases.values())
    assert evaluate_column_function(
        spark, lambda t: wording.has_commentary(t, ["[*]"]), ["a [*]", "a *"]
    ) == [True, False]
    assert evaluate_column_function(
        spark, lambda t: wording.has_commentary(t, []), ["note:"]
    ) == [False]


def test_utc_day_returns_date_in_utc(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        date(2025, 3, 1),
        date(1969, 12, 31),
    ]
