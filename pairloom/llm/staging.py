"""Stage intermediate tables in shared storage to truncate lineage, so executor loss recomputes only one step."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pairloom.llm.memory import release_memory_if_due
from pairloom.operators.layout import short_lived_shuffles
from pairloom.sources.folders import make_unique_path, scratch_folder, store

Stage = Callable[[DataFrame], DataFrame]

# A thread-local property, so other jobs in the same session are not affected.
_PERSIST_DIR_PROPERTY = "pairloom.llm.keptFolder"


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[Stage]:
    """Yield a function that writes a table and reads it back. The staged files are deleted on exit."""
    with scratch_folder(spark, name) as staging_dir:
        yield lambda table: _write(table, f"{staging_dir}/{uuid.uuid4().hex}")


def keep(table: DataFrame, name: str) -> DataFrame:
    """Persist a table that a returned result depends on. Like a checkpoint, it remains in shared storage."""
    return _write(table, _new_persist_dir(table.sparkSession, name))


def keep_union(
    spark: SparkSession, tables: Iterable[DataFrame], schema: str, name: str
) -> DataFrame:
    """Persist a union of tables like ``keep``. Writes are sequential so only one table at a time has shuffle files."""
    persist_dir = _new_persist_dir(spark, name)
    for index, table in enumerate(tables):
        _write(table, f"{persist_dir}/{index}")
    return spark.read.schema(schema).parquet(persist_dir, recursiveFileLookup=True)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables persisted within the block. Save any operator results before it exits."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_PERSIST_DIR_PROPERTY)
    with scratch_folder(spark, "results") as results_dir:
        sc.setLocalProperty(_PERSIST_DIR_PROPERTY, results_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_PERSIST_DIR_PROPERTY, previous_dir)


def _new_persist_dir(spark: SparkSession, name: str) -> str:
    parent_dir = spark.sparkContext.getLocalProperty(_PERSIST_DIR_PROPERTY)
    return (
        f"{parent_dir}/{name}-{uuid.uuid4().hex}"
        if parent_dir
        else make_unique_path(spark, name)
    )


def _write(table: DataFrame, path: str) -> DataFrame:
    with short_lived_shuffles(table.sparkSession):
        stored = store(table, path, compression="zstd")
    release_memory_if_due(table.sparkSession)
    return stored
