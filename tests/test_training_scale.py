"""Check that training and translation shuffle and store only a few bytes per word pair."""

import random
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.operators import packed_numbers, word_translation
from pairloom.operators.word_model import WordModelTraining
from pairloom.sources.buckets import BucketSpec
from pairloom.sources.folders import is_complete, store
from tests.support import assert_same_rows, shuffled
from tests.test_training import LEXICON_SCHEMA, make_training_pairs

N_PAIRS, N_WORDS = 300, 60
N_LINKS = N_PAIRS * N_WORDS**2
SHORT_TEXTS = [("the lung", "그 폐"), ("the rib", "그 늑골"), ("a lung", "폐")]


@pytest.fixture
def long_pairs(spark):
    """Return long training pairs built from synthetic words."""
    rng = random.Random(0)
    words = [f"{i * 7919:x}word" for i in range(200)]
    return make_training_pairs(
        spark,
        [
            [" ".join(rng.sample(words, N_WORDS)) for _ in range(2)]
            for _ in range(N_PAIRS)
        ],
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 1 << 40), min_size=1).map(sorted), min_size=1))
def test_packed_numbers_round_trip(runs):
    values = np.concatenate(runs)
    sizes = np.array(list(map(len, runs)))
    deltas = packed_numbers.concat_binaries(
        packed_numbers.encode_varints(packed_numbers.delta_encode(values, sizes), sizes)
    )
    assert (
        packed_numbers.delta_decode(
            packed_numbers.decode_varints(deltas), sizes
        ).tolist()
        == values.tolist()
    )
    planes = np.frombuffer(
        packed_numbers.encode_byte_planes(values >> 9), np.uint8
    ).reshape(4, -1)
    assert packed_numbers.decode_byte_planes(planes).tolist() == (values >> 9).tolist()


def test_alignment_links_are_shuffled_once_in_compact_encoding(
    spark, long_pairs, out_dir
):
    with shuffled(spark) as shuffle_metrics:
        assert WordModelTraining(long_pairs, out_dir).table(epochs=2).count() == 200**2
    assert 0 < shuffle_metrics["bytes"] < 3 * N_LINKS


def test_checkpoints_are_small_and_not_shuffled_on_resume(spark, long_pairs, out_dir):
    WordModelTraining(long_pairs, out_dir).train(epochs=1)
    with shuffled(spark) as shuffle_metrics:
        losses = sorted(
            WordModelTraining(long_pairs, out_dir).losses(epochs=2).collect()
        )

    assert [row[:3] for row in losses] == [
        (epoch, "train", N_PAIRS * N_WORDS) for epoch in (1, 2)
    ]
    assert 0 < shuffle_metrics["bytes"] < N_LINKS / 10
    assert (
        sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
        < 2.5 * N_LINKS
    )


def list_saved_epochs(checkpoint_dir):
    return sorted(int(path.name) for path in Path(checkpoint_dir, "epochs").iterdir())


def test_rejects_legacy_checkpoint_layout_with_counts_in_blocks(spark, out_dir):
    store(
        spark.range(1).selectExpr("0 AS block", "1 AS n_shards", "X'00' AS expected"),
        f"{out_dir}/blocks",
    )
    with pytest.raises(ValueError, match="earlier layout"):
        WordModelTraining(make_training_pairs(spark, SHORT_TEXTS), out_dir).train(
            epochs=1
        )


def test_sequential_write_is_complete_only_after_last_table(spark, out_dir):
    bucket_spec = BucketSpec(spark, "id", 2)
    dfs = [spark.range(start, start + 3) for start in (0, 3, 6)]
    failing_df = spark.range(1).selectExpr("bigint(raise_error('out of room')) AS id")
    with pytest.raises(Exception, match="out of room"):
        bucket_spec.write_in_turn([*dfs[:2], failing_df], out_dir)
    assert not is_complete(spark, out_dir)

    bucket_spec.write_in_turn(dfs, out_dir, maxRecordsPerFile=1, compression="zstd")

    assert (
        is_complete(spark, out_dir)
        and len(list(Path(out_dir).glob("*.zstd.parquet"))) == 9
    )
    assert_same_rows(bucket_spec.read(out_dir, "id bigint"), [(i,) for i in range(9)])


def make_low_probability_entries(spark, source_expr):
    """Build 100,000 lexicon entries with synthetic target words; ``source_expr`` derives source words from ``id``."""
    target_expr = "translate(string(id), '0123456789', 'abcdefghij') AS target_word"
    return spark.range(100_000).selectExpr(
        f"{source_expr} AS source_word", target_expr, "1e-6 AS probability"
    )


@pytest.fixture
def no_automatic_broadcasts(spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, -1)
    yield
    spark.conf.set(conf_key, original_value)


def test_translation_prunes_lexicon_before_ranking(spark, out_dir):
    entries = [
        ("lung", "폐", 0.6),
        ("rib", ".", 0.9),
        ("rib", "늑골", 0.002),
        ("rib", "뼈", 0.001),
    ]
    entries += [("vein", "가", 0.01), ("vein", "나", 0.01 - 1e-12)]
    unused_df = make_low_probability_entries(
        spark, "translate(string(id), '0123456789', 'qwertyuiop')"
    )
    lexicon_df = store(
        unused_df.union(spark.createDataFrame(entries, LEXICON_SCHEMA)), out_dir
    )
    df = spark.createDataFrame([(1, "lung rib vein")], "pair_id long, input string")

    with shuffled(spark) as shuffle_metrics:
        assert_same_rows(
            word_translation.translate_words(df, lexicon_df),
            [(1, "lung rib vein", "폐 늑골 나")],
        )
    assert 0 < shuffle_metrics["rows"] < 1000
