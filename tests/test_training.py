"""Tests for the word model: parity with plain Python, checkpointing and translation quality."""

import logging
from itertools import permutations
from statistics import mean

import pyarrow.parquet as pq
import pytest

from pairloom.operators import word_translation
from pairloom.plans import training
from tests.support import assert_same_rows, load, write_tables

LEXICON_SCHEMA = "source_word string, target_word string, probability double"


def make_training_pairs(spark, pairs):
    return spark.createDataFrame(
        [("train", *pair) for pair in pairs],
        "split string, input string, output string",
    )


def test_word_by_word_translation_preserves_rare_and_repeated_terms(spark):
    entries = [
        ("lung", "폐", 0.6),
        ("lung", "늑골", 0.4),
        ("field", "폐", 0.5),
        ("the", "있다", 0.05),
        ("the", ".", 0.8),
    ]
    lexicon_df = spark.createDataFrame(
        [*entries, ("5", "5mm", 0.9), ("or", "7개", 0.9), (".", "다", 1.0)],
        LEXICON_SCHEMA,
    )
    lexicon_df = lexicon_df.union(
        spark.createDataFrame([("sarcoidosis", "유육종증", 0.02)], LEXICON_SCHEMA)
    )
    cases = {
        "The Lung field (5 Ribs).": "있다 폐 폐 (5 Ribs).",
        "3 or 3": "3 or 3",
        " ": "",
        None: None,
    }
    cases |= {
        "sarcoidosis": "유육종증",
        "left lung and right lung": "left 폐 and right 폐",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "pair_id long, input string")
    expected = [(i, *case) for i, case in enumerate(cases.items())]
    assert_same_rows(word_translation.translate_words(df, lexicon_df), expected)


def assert_model_unpruned(path):
    totals = (
        pq.read_table(path)
        .group_by("source_word")
        .aggregate([("probability", "sum")])["probability_sum"]
    )
    assert len(totals) > 100 and totals.to_numpy() == pytest.approx(1)


def test_fine_tuning_learns_new_words_and_senses_and_retains_base_vocabulary(
    spark, tmp_path
):
    def make_corpus(domain, en_to_ko):
        return [
            (domain, f"{a} {b}", f"{en_to_ko[a]} {en_to_ko[b]}")
            for a, b in permutations(en_to_ko, 2)
        ]

    pairs = make_corpus("기계", {"gear": "기어", "cell": "전지", "shaft": "축"})
    pairs += make_corpus("기초의학", {"lung": "폐", "cell": "세포", "rib": "늑골"})
    pairs += [
        ("기계", None, "없음"),
        ("의학", "lung", None),
        ("의학", " ", ""),
        (None, "vein", "정맥"),
    ]
    sources = ["gear cell lung vein", "", None]
    data_dir = write_tables(
        tmp_path,
        tech_corpus=[
            (i, None, "train", domain, None, en, ko)
            for i, (domain, en, ko) in enumerate(pairs)
        ],
        test_corpus=[(i, None, source, None) for i, source in enumerate(sources)],
    )

    translations = {
        "base": ["기어 전지 lung vein", "", None],
        "tuned": ["기어 세포 폐 vein", "", None],
    }
    expected = [
        (i, system, sources[i], texts[i])
        for system, texts in translations.items()
        for i in range(3)
    ]
    assert_same_rows(training.adapt_model_to_domain(spark, data_dir), expected)
