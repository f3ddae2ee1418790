"""Release Spark driver memory held by completed steps.

Spark cleans up a step's broadcasts and shuffles only after they are garbage collected, and the heap keeps growing
until then. Off-heap memory freed by the JVM and Python is also retained by their allocators. Over hundreds of steps
the driver ends up holding far more memory than it uses, all of which counts toward the container's memory limit.
"""

from __future__ import annotations

import gc
from contextlib import suppress
from time import monotonic

import pyarrow as pa
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

MIN_INTERVAL_SECONDS = 5
# GC pauses grow with the driver's heap, so releases are throttled to this fraction of wall-clock time.
MAX_TIME_SHARE = 0.03

_next_release = monotonic() + MIN_INTERVAL_SECONDS


def release_memory_if_due(spark: SparkSession) -> None:
    """Release driver memory unless it was released recently. Call this after every step."""
    global _next_release
    if (start_time := monotonic()) >= _next_release:
        release(spark)
        _next_release = start_time + max(
            MIN_INTERVAL_SECONDS, (monotonic() - start_time) / MAX_TIME_SHARE
        )


def release(spark: SparkSession) -> None:
    """Run garbage collection in the driver's Python and JVM processes and return free pages to the OS."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    spark._jvm.java.lang.System.gc()
    # Not all JVMs support this command.
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Run the equivalent of ``jcmd PID System.trim_native_heap`` in-process and return its output."""
    jvm = spark._jvm

    def to_java_array(element_type: JavaClass, *items: object) -> JavaArray:
        array = spark.sparkContext._gateway.new_array(element_type, len(items))
        for i, item in enumerate(items):
            array[i] = item
        return array

    # Py4J cannot access the platform MBean server's methods, so use reflection on the MBeanServer interface.
    lang = jvm.java.lang
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments = (
        mbean_name,
        "systemTrimNativeHeap",
        to_java_array(lang.Object),
        to_java_array(lang.String),
    )
    type_names = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    param_types = to_java_array(lang.Class, *map(lang.Class.forName, type_names))
    method = lang.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    return method.invoke(mbean_server, to_java_array(lang.Object, *arguments))
