"""Test that Spark driver memory is released after pipeline steps finish."""

import gc
import os
import platform
import weakref

import pytest
from py4j.protocol import Py4JError

from pairloom.llm import memory
from pairloom.llm.packets import PACKET_SCHEMA, PacketStore
from pairloom.llm.quality import evaluate_quality
from pairloom.llm.staging import keep
from tests.llm.corpora import make_documents_df, generate_text


class ReferenceCycle:
    def __init__(self):
        self.itself = self


def test_quality_results_remain_readable_after_broadcasts_are_destroyed(
    spark, monkeypatch
):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)

    quality_df = evaluate_quality(
        make_documents_df(spark, [generate_text(seed, 300) for seed in range(11)])
    )

    assert broadcasts and not any(
        bc._jbroadcast.isValid() or os.path.exists(bc._path) for bc in broadcasts
    )
    assert [row.kept for row in quality_df.collect()] == [True] * 11


@pytest.mark.parametrize("as_packets", [False, True])
def test_writing_step_output_triggers_python_and_jvm_gc(
    spark, monkeypatch, out_dir, as_packets
):
    df = spark.createDataFrame([(0, 0, b"", "any")], PACKET_SCHEMA)
    java_lang = spark._jvm.java.lang
    # Objects that survive a full GC are promoted to the old generation, which minor collections skip.
    cycle = ReferenceCycle()
    jvm_object = spark._jvm.java.util.ArrayList()
    python_ref = weakref.ref(cycle)
    jvm_ref = java_lang.ref.WeakReference(jvm_object)
    gc.collect()
    java_lang.System.gc()
    spark.sparkContext._gateway.detach(jvm_object)
    del cycle
    monkeypatch.setattr(memory, "_next_release", 0)

    if as_packets:
        PacketStore(spark, out_dir, 1).add(df)
    else:
        keep(df, "any")

    assert python_ref() is None and jvm_ref.get() is None


@pytest.mark.parametrize(
    ("seconds", "expected"), [(0.01, list(range(0, 100, 5))), (1, [0, 34, 68])]
)
def test_release_interval_scales_with_release_duration(monkeypatch, seconds, expected):
    clock, release_times = [0], []

    def fake_release(_):
        release_times.append(clock[0])
        clock[0] += seconds

    for name, value in {
        "monotonic": lambda: clock[0],
        "release": fake_release,
        "_next_release": 0,
    }.items():
        monkeypatch.setattr(memory, name, value)
    for now in range(100):
        clock[0] = now
        memory.release_memory_if_due(None)

    assert release_times == expected


def test_native_heap_trim_runs_where_supported_and_failure_is_non_fatal(
    spark, monkeypatch
):
    if platform.libc_ver()[0] == "glibc":
        assert "Trim native heap" in memory._trim_native_heap(spark)
    trim_calls = []

    def fail_trim(session):
        trim_calls.append(session)
        raise Py4JError("No such operation")

    monkeypatch.setattr(memory, "_trim_native_heap", fail_trim)
    monkeypatch.setattr(memory, "_next_release", 0)

    assert keep(spark.range(3), "any").count() == 3 and trim_calls == [spark]
