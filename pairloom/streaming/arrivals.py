"""Helpers for reading input tables as file streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pairloom.sources.folders import is_file
from pairloom.sources.tables import SCHEMAS

# Keep unbounded state on disk in RocksDB, and checkpoint only the changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    A micro-batch is limited to ``max_files`` files if set, otherwise to about ``max_bytes``. With an ``interval``, such
    as '1 minute', the stream keeps polling for new files; without one it processes the available files and stops.
    """

    max_files: int | None = None
    max_bytes: int = 64 << 30
    interval: str | None = None


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    rate_limit = (
        {"maxFilesPerTrigger": config.max_files}
        if config.max_files
        else {"maxBytesPerTrigger": config.max_bytes}
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**rate_limit).parquet(path)


def run_stream(
    writer: DataStreamWriter, out_dir: str, config: TriggerConfig = TriggerConfig()
) -> None:
    """Run a streaming query until it terminates, resuming from its checkpoint in ``out_dir``."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
