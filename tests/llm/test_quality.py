"""Test quality metrics, language models and filtering decisions against reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm import jobs, kneser_ney, word_grams
from pairloom.llm.quality import MAX_NATS, evaluate_quality, measure
from pairloom.llm.word_counts import ShardingPlan
from pairloom.llm.words import compute_family_hashes, hash_words
from pairloom.sources.folders import list_dir, make_unique_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import load


def measures(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def content_share(text):
    data = (text or "").encode()
    return (len(b"".join(re.findall(rb"(?s)[0-9A-Za-z\x80-\xff]+.?", data))) + 1) / (
        len(data) + 1
    )


class ReferenceKneserNeyModel:
    """Recursive reference implementation of byte-level interpolated modified Kneser-Ney smoothing."""

    n_symbols = 256

    def __init__(self, texts, order):
        self.order = order
        self.discounts = {}
        self.followers = defaultdict(dict)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[n] = kneser_ney.FALLBACK_DISCOUNTS
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    count
                    - (count + 1)
                    * ratio
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                self.discounts[n] = (
                    estimates if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / self.n_symbols
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram)][min(count, 3) - 1]
            for symbol, count in counts.items()
        }
        return (
            counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def log_perplexity(self, text):
        counts = Counter(self.grams(text))
        return (
            -sum(
                count * math.log(self.probability(ngram))
                for ngram, count in counts.items()
            )
            / counts.total()
        )


class ReferenceKneserNeyWordModel(ReferenceKneserNeyModel):
    """Word-level model with leave-one-out scoring that counts each n-gram once per family of near-duplicates."""

    def grams(self, family):
        return {ngram for text in family for ngram in self.windows(text)}

    def windows(self, text):
        padded = ["begin"] * (self.order - 1) + (text or "").encode().split() + ["end"]
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def left_out(self, ngram):
        self.n_symbols, original_counts = len(self.followers[()]) + 1, {}
        for i in range(self.order):
            original_counts[ngram[i:-1]] = counts = self.followers[ngram[i:-1]]
            self.followers[ngram[i:-1]] = Counter(counts) - Counter(ngram[-1:])
            if counts[ngram[-1]] > 1:
                break
        probability = self.probability(ngram)
        self.followers.update(original_counts)
        return probability

    def log_perplexity(self, text):
        return -mean(math.log(self.left_out(ngram)) for ngram in self.windows(text))

    def lowest_order(self, text):
        counts, log_probs = self.followers[()], []
        for *_, word in self.windows(text):
            self.n_symbols, self.followers[()] = len(counts) + 1, Counter(
                counts
            ) - Counter([word])
            log_probs.append(math.log(self.probability((word,))))
        self.followers[()] = counts
        return -mean(log_probs)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab é\n\n  \r#\u00a0", max_size=60),
        min_size=1,
    )
)
def test_quality_metrics_match_reference(texts):
    *counts, content_ratios, _ = measure(pa.array(texts, pa.string()))
    assert list(zip(*counts)) == list(map(measures, texts))
    assert content_ratios == pytest.approx(list(map(content_share, texts)))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(["a" * 7, *"ab\0 \n"])).map("".join),
        min_size=1,
    )
)
def test_word_hashes_are_unique_and_family_hashes_are_batch_independent(texts):
    words_per_text = [(text or "").encode().split() for text in texts]
    hashes = hash_words(pa.array(texts, pa.string()))
    all_words = [word for words in words_per_text for word in words]
    assert hashes.lengths.tolist() == list(map(len, words_per_text))
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )
    assert compute_family_hashes(hashes).view("i8").tolist() == list(
        map(family_of, texts)
    )


def family_of(text):
    return (
        compute_family_hashes(hash_words(pa.array([text], pa.string())))
        .view("i8")
        .item()
    )


@pytest.mark.parametrize(("order", "width"), [(1, 1), (2, 2), (3, 4), (4, 4), (6, 8)])
def test_byte_ngrams_use_smallest_dtype_for_order(order, width):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    ngrams = np.concatenate(
        [
            part.values
            for part in kneser_ney._extract_ngrams(pa.array(texts, pa.string()), order)
        ]
    )
    codes, uniques = kneser_ney._factorize_ngrams(ngrams, order)

    expected = [
        int.from_bytes(ngram)
        for text in texts
        for ngram in ReferenceKneserNeyModel([], order).grams(text)
    ]
    assert ngrams.tolist() == uniques[codes].tolist() == expected
    assert ngrams.itemsize == width and len(uniques) == len(set(expected))


def test_byte_perplexities_of_seen_and_unseen_texts_match_reference_with_shard_join(
    spark,
):
    corpora = {
        "a": [generate_text(seed, 150) for seed in range(20)] + ["ab " * 750_000],
        None: EDGE_CASE_TEXTS,
    }
    train_rows = [(text, lang) for lang, texts in corpora.items() for text in texts]
    eval_rows = [
        *train_rows,
        (generate_text(99, 200), "a"),
        ("zq ж", "a"),
        ("one two", None),
        ("one", "unknown"),
    ]

    model = kneser_ney.train(
        spark.createDataFrame(train_rows, "text string, lang string"),
        order=4,
        head_entries=200,
    )
    documents_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(eval_rows)],
        "doc_id long, text string, lang string",
    )
    actual = dict(kneser_ney.compute_log_perplexities(documents_df, model).collect())

    reference_models = {
        lang: ReferenceKneserNeyModel(corpora.get(lang, []), 4)
        for lang in ("a", None, "unknown")
    }
    assert sum(
        reference_models["a"].probability(b"kat" + bytes([next_byte]))
        for next_byte in range(256)
    ) == pytest.approx(1)
    expected = {
        i: reference_models[lang].log_perplexity(text)
        for i, (text, lang) in enumerate(eval_rows)
    }
    assert actual == pytest.approx(expected, abs=1e-5)
    shards = model.shards.collect()
    assert all(shard["keys"] == sorted(shard["keys"]) for shard in shards)
    assert 0 < sum(len(shard["keys"]) for shard in shards if shard.is_head) <= 200


@pytest.mark.parametrize(
    "waves", [ShardingPlan(), ShardingPlan(n_waves=3, n_shards=5, shard_words=16)]
)
def test_word_perplexities_count_near_duplicates_once_with_shard_join(spark, waves):
    original = generate_text(99, 150, 60)
    near_duplicates = [original, original, apply_random_edits(original, 3, 0)]
    families = [
        near_duplicates,
        ["ab " * 50],
        *([generate_text(seed, 150, 60)] for seed in range(20)),
    ]
    corpora = {"a": families, None: [[text] for text in EDGE_CASE_TEXTS]}
    rows = [
        (text, lang)
        for lang, corpus in corpora.items()
        for family in corpus
        for text in family
    ]
    documents_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    [family_hash] = set(map(family_of, near_duplicates))

    model = word_grams.train(
        documents_df,
        spark.createDataFrame([(family_hash,)], "family long"),
        waves,
        head_entries=100,
    )
    actual = dict(
        word_grams.log_perplexities(documents_df, model)
        .select("doc_id", "wording")
        .collect()
    )

    reference_models = {
        lang: ReferenceKneserNeyWordModel(corpus, 3) for lang, corpus in corpora.items()
    }
    expected = {
        i: reference_models[lang].log_perplexity(text)
        for i, (text, lang) in enumerate(rows)
    }
    assert actual == pytest.approx(expected, abs=1e-5)
    shard_keys = [
        np.frombuffer(shard.data, word_grams.WEIGHTS.dtype)["key"].tolist()
        for shard in model.shards.collect()
    ]
    assert all(keys == sorted(keys) for keys in shard_keys)
    assert 0 < len(model.head.value[0]) <= 100 and sum(map(len, shard_keys)) > 200


def test_perplexity_bounds_and_filter_decisions_match_reference_models(spark):
    # Synthetic low-quality documents: gibberish words, a repeated syllable and shuffled characters.
    gibberish = " ".join(f"{n * 7919:x}Z" for n in range(60))
    repetitive_text = " ".join("mul" * n for n in range(1, 52))
    corpora = {
        f"copies {n}": [
            *(generate_text(seed, 80) for seed in range(24)),
            gibberish,
            *[repetitive_text] * n,
        ]
        for n in (1, 2, 50)
    }
    shuffled_text = "".join(
        random.Random(0).sample(generate_text(31, 80), len(generate_text(31, 80)))
    )
    corpora |= {
        None: [generate_text(30, 80), shuffled_text, None],
        "short only": ["two words"],
    }
    rows = [(text, lang) for lang, texts in corpora.items() for text in texts]
    staging_dir = make_unique_path(spark, "any").rpartition("/")[0]
    documents_df = make_documents_df(spark, *zip(*rows))
    entries_before = list_dir(spark, staging_dir)

    actual = sorted(evaluate_quality(documents_df).collect())

    def compute_byte_score(model, text):
        return model.log_perplexity(text) / content_share(text)

    def compute_iqr_bounds(values):
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        return q1 - max(3 * (q3 - q1), 0.25), q3 + max(3 * (q3 - q1), 0.25)

    pooled_model = ReferenceKneserNeyModel([text for text, _ in dict.fromkeys(rows)], 3)
    pooled_bounds = compute_iqr_bounds(
        [
            compute_byte_score(pooled_model, text)
            for text, _ in dict.fromkeys(rows)
            if measures(text)[0] >= 50
        ]
    )
    for lang in list(corpora)[:-1]:
        texts = list(dict.fromkeys(corpora[lang]))
        byte_model, word_model = (
            ReferenceKneserNeyModel(texts, 3) if lang else pooled_model
        ), ReferenceKneserNeyWordModel(zip(texts), 3)
        scores = {
            text: (
                compute_byte_score(byte_model, text),
                word_model.log_perplexity(text),
                word_model.lowest_order(text),
            )
            for text in filter(None, texts)
        }
        byte_scores, *word_scores = zip(*scores.values())
        expected_bounds = *(
            compute_iqr_bounds(byte_scores) if lang else pooled_bounds
        ), *(compute_iqr_bounds(values)[1] for values in word_scores)
        for row, (text, _) in zip(actual, rows):
            if row.lang == lang and text:
                perplexities = (
                    row.perplexity,
                    row.wording_perplexity,
                    row.vocabulary_perplexity,
                )
                bounds = [
                    row[f"{name}_perplexity"]
                    for name in ("min", "max", "max_wording", "max_vocabulary")
                ]
                assert np.log(perplexities) == pytest.approx(scores[text], abs=1e-5)
                assert np.log(bounds) == pytest.approx(expected_bounds, abs=2e-3)
                assert row.kept == (
                    expected_bounds[0] <= scores[text][0]
                    and all(np.less_equal(scores[text], expected_bounds[1:]))
                )
    repetitive_rows = [
        row for row, (text, _) in zip(actual, rows) if text == repetitive_text
    ]
    assert (
        all(
            row.perplexity < row.min_perplexity and not row.kept
            for row in repetitive_rows
        )
        and len(repetitive_rows) == 53
    )
    assert [row.kept for row in actual[-4:]] == [True, False, False, False]
    assert len(list_dir(spark, staging_dir)) == len(entries_before) + 1


def test_rejects_symbol_free_keyword_lists_and_shuffled_words(spark):
    phrases = [generate_text(seed, 4) for seed in range(300)]
    clean_texts = [
        " ".join(random.Random(seed).sample(phrases, 60)) for seed in range(81)
    ]
    # Synthetic low-quality documents made of valid words: a list of unique keywords and a shuffled document.
    keywords = " ".join(
        dict.fromkeys(random.Random(0).sample(" ".join(clean_texts).split(), 120))
    )
    shuffled_text = " ".join(random.Random(0).sample(clean_texts.pop().split(), 240))

    rows = sorted(
        evaluate_quality(
            make_documents_df(spark, [*clean_texts, keywords, shuffled_text])
        ).collect()
    )

    assert [row.kept for row in rows] == [True] * 80 + [False] * 2
    assert all(
        not row.base_failed and row.min_perplexity < row.perplexity < row.max_perplexity
        for row in rows
    )


def test_rejects_labelled_keyword_lists_with_separators_removed(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    low_quality_ids = {
        label["doc_id"] for label in load(sample_dir, "labels") if label["quality"] == 0
    }
    keyword_list_ids = low_quality_ids & {
        row["doc_id"]
        for row in load(sample_dir, "documents")
        if row["text"].count(" | ") > 20
    }

    rows = evaluate_quality(
        documents_df.selectExpr("doc_id", "lang", "replace(text, ' | ', ' ') AS text")
    ).collect()

    assert {
        row.kept
        for row in rows
        if row.doc_id in keyword_list_ids and not row.base_failed
    } == {False}


def test_perplexity_bounds_reject_outliers_and_keep_large_duplicate_cluster(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(80)]
    duplicates = [clean_texts[0]] * 30 + [
        apply_random_edits(clean_texts[0], 1, seed) for seed in range(10)
    ]
    # Synthetic low-quality documents: gibberish words and a repeated syllable.
    gibberish = " ".join(f"{n * 7919:x}Z" for n in range(100))
    repetitive_text = " ".join("mul" * n for n in range(1, 55))
    rare_lang_texts = [gibberish, clean_texts[1]]
    texts = [
        *clean_texts,
        *duplicates,
        gibberish,
        repetitive_text,
        "so and so " * 100,
        *EDGE_CASE_TEXTS,
        *rare_lang_texts,
    ]
    langs = [None] * (len(texts) - 2) + ["rare"] * 2

    rows = sorted(evaluate_quality(make_documents_df(spark, texts, langs)).collect())

    assert [row[1:6] for row in rows] == list(map(measures, texts))
    assert [row.kept for row in rows] == [True] * 120 + [False] * (
        3 + len(EDGE_CASE_TEXTS)
    ) + [False, True]
    assert [row.lang for row in rows] == langs
    assert [row.base_failed for row in rows[120:124]] == [False, False, True, True]
    assert (
        rows[120].perplexity > rows[120].max_perplexity
        and rows[121].perplexity < rows[121].min_perplexity
    )


def test_rejects_low_quality_text_with_too_few_documents_for_per_language_bounds(spark):
    # Synthetic low-quality document: words padded with trailing symbols.
    texts = [
        *(generate_text(seed, 300) for seed in range(11)),
        generate_text(11, 300).replace(" ", "### "),
    ]

    rows = sorted(
        evaluate_quality(
            make_documents_df(spark, texts, ["a", "b", None] * 4)
        ).collect()
    )

    assert [row.kept for row in rows] == [True] * 11 + [False] and not rows[
        -1
    ].base_failed


def test_rejects_symbol_padding_seen_in_training(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(80)]
    # Synthetic low-quality documents: words padded with trailing symbols, and symbol-only text.
    padded_texts = [
        generate_text(seed, 300).replace(" ", f"{'#*$%&'[seed % 5] * 3} ")
        for seed in range(80, 90)
    ]
    symbols_only = " ".join(map("".join, product("#*$%&|<>", repeat=4)))

    rows = sorted(
        evaluate_quality(
            make_documents_df(spark, [*clean_texts, *padded_texts, symbols_only])
        ).collect()
    )

    assert [row.kept for row in rows] == [True] * 80 + [False] * 11 and not any(
        row.base_failed for row in rows
    )
    assert rows[-1].perplexity == pytest.approx(math.exp(MAX_NATS))


def test_filter_decisions_agree_with_held_out_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.rate_quality(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        row["doc_id"]: measures(row["text"]) for row in load(sample_dir, "documents")
    }
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in load(sample_dir, "labels")
    ]
    low_quality_kept, high_quality_kept = (
        [
            row.kept
            for label, row in labelled_rows
            if label == quality and not row.base_failed
        ]
        for quality in (0, 1)
    )
    assert mean(high_quality_kept) > 0.95 and mean(low_quality_kept) < 0.1
