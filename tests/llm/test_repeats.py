"""Test repeated passage removal against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm import jobs
from pairloom.llm.anchors import AnchorSegmenter
from pairloom.llm.ragged import Ragged, run_bounds
from pairloom.llm.repeats import RepeatFinder
from pairloom.llm.shared_passages import count_shared_words
from pairloom.llm.suffix_sort import HashCollisionError, Suffixes, compute_match_extents
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, load


def find_repeated_spans(texts, window):
    """Yield each text's UTF-8 bytes and the maximal byte spans covered by repeated windows."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in texts
        for i in range(len(data) - window + 1)
    )
    for data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        yield data, [run.span() for run in re.finditer(b"x+", mask)]


def shared_words(texts, window):
    """Count the words in each text covered by the first occurrence of any n-gram shared with another text."""
    first_positions = []
    for words in ((text or "").encode().split() for text in texts):
        first_positions.append(
            {
                tuple(words[i : i + window]): i
                for i in reversed(range(len(words) - window + 1))
            }
        )
    doc_freq = Counter(ngram for positions in first_positions for ngram in positions)
    return [
        len(
            {
                start + offset
                for ngram, start in positions.items()
                if doc_freq[ngram] > 1
                for offset in range(window)
            }
        )
        for positions in first_positions
    ]


def remove_spans(data, spans):
    boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=80))
def test_suffix_array_is_sorted(text):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text))
    order, _ = Suffixes(data, starts, len(text) - starts, 48_271).sorted_in(
        np.array([0, len(text)])
    )
    assert order.tolist() == sorted(starts, key=lambda start: text[start:])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=70), max_size=6), st.integers(1, 12))
def test_anchored_suffix_sort_finds_all_repeats(texts, window):
    texts = [*texts, "c" * window]
    [batch] = AnchorSegmenter(window, max(window // 4, 1)).segments(
        Ragged.of_bytes(pa.array(texts))
    )
    rows, starts, sizes, anchor_offsets, keys, run_lengths = (
        column[np.argsort(batch.key)] for column in batch
    )
    segments = pa.array(
        [
            texts[row][start : start + size]
            for row, start, size in zip(rows, starts, sizes)
        ]
    )

    extents = compute_match_extents(
        Ragged.of_bytes(segments), anchor_offsets, run_bounds(keys), window
    )

    covered = set()
    for row, start, anchor_offset, run_length, left_extent, right_extent in zip(
        rows, starts, anchor_offsets, run_lengths, *extents
    ):
        covered |= {
            (row, start + i)
            for i in (
                *range(run_length),
                *range(anchor_offset - left_extent, anchor_offset + right_extent),
            )
        }
    expected_spans = (spans for _, spans in find_repeated_spans(texts, window))
    assert covered == {
        (row, i)
        for row, spans in enumerate(expected_spans)
        for span in spans
        for i in range(*span)
    }


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so these two strings collide.
    args = (
        Ragged.of_bytes(pa.array(["xabc", "xcba"])),
        np.array([0, 0]),
        np.array([0, 2]),
        4,
    )
    with pytest.raises(HashCollisionError):
        compute_match_extents(*args, bases=[1])
    assert not np.any(compute_match_extents(*args, bases=[1, 257]))


def test_removes_repeats_with_skewed_buckets_periodic_texts_and_edge_cases(spark):
    rng = random.Random(0)
    passage = generate_text(0, 20)
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(seed, 4)}{passage[seed % 7 :]}{generate_text(-seed, 5)}"
            for seed in range(2, 80)
        ),
        *(apply_random_edits(passage, 2, seed) for seed in range(20)),
        *("".join(rng.choices(["aaaa", "aaab"], k=40)) for _ in range(8)),
        *("z" * 200_000, "start " + "ab " * 50 + "end", "y" * 40, "w" * 41),
        *(
            generate_text(90, 5),
            generate_text(91, 5),
            generate_text(90, 5)[-25:] + generate_text(91, 5)[:25],
        ),
        *(long_text, long_text[65_000:66_500]),
    ]

    actual_df = RepeatFinder(window=40, bucket_size=12).remove(
        make_documents_df(spark, texts)
    )

    expected = [
        (
            i,
            len(data),
            [{"start": start, "end": end} for start, end in spans],
            remove_spans(data, spans),
        )
        for i, (data, spans) in enumerate(find_repeated_spans(texts, 40))
    ]
    assert_same_rows(actual_df, expected)


def test_clean_preserves_schema_and_utf8_character_boundaries(spark):
    passage = generate_text(0, 12)
    # Across the first two documents, the characters adjacent to the passage differ in only one of their two bytes.
    documents_df = make_documents_df(
        spark,
        [f"aé{passage}éb", f"cĩ{passage}èd", f" {passage}\n", None, " ", "untouched"],
    )

    cleaned_df = RepeatFinder(window=30).clean(documents_df)

    assert cleaned_df.dtypes == documents_df.dtypes
    expected = [
        (0, "ab", 2),
        (1, "cd", 2),
        (3, None, -1),
        (4, " ", -1),
        (5, "untouched", -1),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)
    assert all(
        value == {"extra": 1}
        for value in cleaned_df.first()[-len(CONFLICTING_COLUMNS) :]
    )


def test_shared_word_count_includes_only_cross_document_passages(spark):
    rng = random.Random(0)
    shared_passage = generate_text(1, 6)
    unshared_passage = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"x {shared_passage} y",
            shared_passage.replace(" ", " \n"),
            f"{shared_passage} z {shared_passage}",
            shared_passage.rpartition(" ")[0],
        ),
        *(
            f"{unshared_passage} and {unshared_passage}",
            "again " * 5000,
            generate_text(3, 40_000),
            generate_text(3, 40_000)[-200:],
        ),
        *(" ".join(rng.choices("abc", k=30)) for _ in range(20)),
        *[generate_text(4, 12)] * 1500,
    ]

    actual_df = count_shared_words(make_documents_df(spark, texts), min_words=6)

    assert_same_rows(
        actual_df, [row for row in enumerate(shared_words(texts, 6)) if row[1]]
    )
    assert count_shared_words(make_documents_df(spark, [])).count() == 0


def test_repeats_job_reports_all_documents(spark, tiny_dir):
    rows = load(tiny_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(data),
            len(data) - len(cleaned := remove_spans(data, spans)),
            len(spans),
            hashlib.sha256(cleaned),
        )
        for row, (data, spans) in zip(
            rows, find_repeated_spans([row["text"] for row in rows], 400)
        )
    ]
    shared_counts = shared_words([row["text"] for row in rows], 51)
    expected = [
        (*row, digest.hexdigest(), n_words > 0, n_words)
        for (*row, digest), n_words in zip(expected, shared_counts)
    ]
    assert_same_rows(jobs.report_repeats(spark, tiny_dir), expected)
