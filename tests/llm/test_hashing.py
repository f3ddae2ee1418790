"""Test the vectorized hash helpers against pure Python references, including heavily skewed inputs."""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm.hash_sets import BloomFilter, SortedHashes
from pairloom.llm.hashing import (
    BASE,
    mix64,
    factorize,
    find_duplicate_hashes,
    sort_hashes,
)
from pairloom.llm.packets import Kind, make_record_dtype, sum_by_key
from pairloom.llm.words import compute_rolling_hashes
from tests.support import shuffled

HASH_UPPER_BOUND = 1 << 64
HASHES = st.lists(
    st.integers(0, 9)
    | st.integers(HASH_UPPER_BOUND - 3, HASH_UPPER_BOUND - 1)
    | st.integers(0, HASH_UPPER_BOUND - 1)
)


def test_mix64_matches_splitmix64_without_mutating_input():
    states = np.arange(1, 4, dtype=np.uint64) * np.uint64(BASE)
    states.flags.writeable = False
    # The first outputs of SplitMix64 for seed 0.
    assert mix64(states).tolist() == [
        0xE220A8397B1DCDAF,
        0x6E789E6AA1B965F4,
        0x06C45D188009454F,
    ]


@settings(deadline=None)
@given(HASHES)
def test_sort_hashes_is_stable_when_only_low_bits_differ(values):
    indices, sorted_hashes = sort_hashes(np.array(values, np.uint64))
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert sorted_hashes.tolist() == sorted(values)


@settings(deadline=None)
@given(HASHES)
def test_duplicate_hashes_are_paired_with_previous_occurrence(values):
    expected, last_seen = [], {}
    for i, value in enumerate(values):
        expected += [(last_seen[value], i)] if value in last_seen else []
        last_seen[value] = i
    assert sorted(zip(*find_duplicate_hashes(np.array(values, np.uint64)))) == sorted(
        expected
    )


@settings(deadline=None)
@given(HASHES)
def test_factorize_and_sum_by_key_return_one_entry_per_distinct_hash(values):
    keys = np.array(values, np.uint64)
    codes, uniques = factorize(keys)
    assert uniques[codes].tolist() == values and len(uniques) == len(set(values))
    totals, sorted_keys = sum_by_key(
        Kind("any", make_record_dtype(key="u8", times="i8")).of(key=keys, times=1),
        keys,
        ["times"],
    )
    assert totals.tolist() == sorted(
        Counter(values).items()
    ) and sorted_keys.tolist() == sorted(set(values))


@settings(deadline=None)
@given(HASHES, HASHES)
def test_sorted_hashes_lookup_handles_present_and_missing_keys(
    stored_keys, lookup_keys
):
    stored_keys = sorted(set(stored_keys))
    indices = SortedHashes(np.array(stored_keys, np.uint64)).places(
        np.array(lookup_keys + stored_keys, np.uint64)
    )
    assert indices.tolist() == [
        stored_keys.index(key) if key in stored_keys else len(stored_keys)
        for key in lookup_keys + stored_keys
    ]


@settings(deadline=None)
@given(HASHES, st.integers(1, 12))
def test_rolling_hashes_match_horners_rule(values, width):
    windows = (
        values[start : start + width] for start in range(len(values) - width + 1)
    )
    expected = [
        reduce(lambda acc, value: (acc * BASE + value) % HASH_UPPER_BOUND, window)
        for window in windows
    ]
    assert (
        compute_rolling_hashes(np.array(values, np.uint64), width).tolist() == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["wide", "narrow"]),
            st.lists(st.integers(0, 255), max_size=3),
        )
    )
)
def test_record_type_unpacks_only_matching_packets_from_mixed_batch(packets):
    record_types = {
        "wide": Kind("wide", make_record_dtype(value="u8")),
        "narrow": Kind("narrow", make_record_dtype(value="u1")),
    }
    rows = [
        {"kind": name, "data": record_types[name].of(value=values).tobytes()}
        for name, values in packets
    ]
    batch = pa.RecordBatch.from_pylist(
        rows, pa.schema({"kind": pa.string(), "data": pa.binary()})
    )
    for name, record_type in record_types.items():
        expected = [values for type_name, values in packets if type_name == name]
        actual = record_type.unpacked(batch)
        assert actual.values["value"].tolist() == sum(
            expected, []
        ) and actual.lengths.tolist() == list(map(len, expected))


def test_distributed_bloom_filter_build_is_accurate_and_shuffles_few_rows(spark):
    keys = mix64(np.arange(600_000, dtype=np.uint64))

    with shuffled(spark) as shuffle_metrics:
        bloom_filter = BloomFilter(
            spark.range(0, 300_000, 1, 3),
            lambda batch: mix64(batch["id"].to_numpy().view(np.uint64)),
        )

    assert (
        bloom_filter.may_hold(keys[:300_000]).all()
        and bloom_filter.may_hold(keys[300_000:]).mean() < 0.002
    )
    assert 0 < shuffle_metrics["rows"] < 1000
