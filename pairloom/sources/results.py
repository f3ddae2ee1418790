"""Incremental result storage across runs. Committed files are immutable, so a failed write cannot lose data."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, pmod, xxhash64, zeroifnull
from pyspark.sql.types import IntegralType, StructType

from pairloom.operators.latest import get_latest_rows
from pairloom.sources.folders import (
    WRITE_OPTIONS,
    list_dir,
    exists,
    is_complete,
    read_json,
    remove_temp_dir,
    scratch_folder,
    store,
    write_json,
)


def read_parts(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


@dataclass(frozen=True)
class NumberedParts:
    """A directory of numbered Parquet tables, each visible only after its write has committed."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def path(self, part_number: int) -> str:
        return f"{self.folder}/{part_number:08d}"

    def numbers(self, after: int = 0) -> list[int]:
        """Return the committed part numbers greater than ``after``, in ascending order. Numbering starts at 1."""
        return [
            number
            for number in self._started()
            if number > after and is_complete(self.spark, self.path(number))
        ]

    def last(self) -> int:
        """Return the highest committed part number, or 0 if there is none."""
        return next(
            (
                number
                for number in self._started()[::-1]
                if is_complete(self.spark, self.path(number))
            ),
            0,
        )

    def write(self, part_number: int, table: DataFrame, **options: object) -> DataFrame:
        """Write a part, overwriting any output from a failed attempt, and return the written rows."""
        return store(table, self.path(part_number), **options)

    def read(self, part_numbers: Sequence[int]) -> DataFrame:
        """Read the given parts. Part 0 represents the empty initial state."""
        return read_parts(
            self.spark,
            self.schema,
            [self.path(number) for number in part_numbers if number],
        )

    def _started(self) -> list[int]:
        return sorted(
            int(name) for name in list_dir(self.spark, self.folder) if name.isdigit()
        )


class UpsertTable:
    """A versioned Parquet table that exposes the latest row per key. Concurrent writers are not supported.

    The table is partitioned as ``version=V/bucket=B``, where a bucket is a range of ``ids_per_bucket`` values of the
    first key column. IDs mostly increase over time, so a batch touches few buckets. A merge rewrites only those under
    the next version, which becomes visible once Spark commits it. Reads prune partitions to the latest version of each
    bucket and never shuffle the table. ``ids_per_bucket`` is fixed by the first merge.

    Buckets written by this instance are deleted one merge after they are superseded, so readers of the previous version
    can finish. ``unused_parts`` lists stale partitions from earlier runs for the storage owner to clean up.
    """

    # Higher ID ranges wrap around to the same buckets, which caps the directory count even for sparse IDs.
    MAX_BUCKETS = 1 << 12

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str],
        ids_per_bucket: int = 1 << 18,
    ):
        self.key, self.order = list(key), list(order)
        self._spark = spark
        self._folder = folder
        self._width_file = f"{folder}/_ids_per_bucket.json"
        self._ids_per_bucket = (
            read_json(spark, self._width_file) if self._has_width() else ids_per_bucket
        )
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_versions: dict[int, int] = {}
        self._superseded: set[str] = set()

    def version(self) -> int:
        """Return the current version, which is the number of committed merges."""
        names = [
            name
            for name in list_dir(self._spark, self._folder)
            if not name.startswith((".", "_"))
        ]
        if not all(name.startswith("version=") for name in names):
            raise ValueError(
                f"{self._folder} holds something other than a table of versions."
            )
        versions = sorted(
            (int(name.removeprefix("version=")) for name in names), reverse=True
        )
        return next(
            (
                version
                for version in versions
                if is_complete(self._spark, self._path(version))
            ),
            0,
        )

    def merge(self, updates_df: DataFrame, is_stored: bool = False) -> None:
        """Upsert a batch, keeping the latest row per key. Batches may arrive out of order or be replayed.

        The batch is read twice, so it is materialized first unless ``is_stored`` indicates that it already is.
        """
        version = self.version()
        if not self._has_width():
            write_json(self._spark, self._width_file, self._ids_per_bucket)
        with scratch_folder(self._spark, "delivery") as temp_dir:
            updates_df = updates_df.select(*self._schema.names)
            updates_df = updates_df if is_stored else store(updates_df, temp_dir)
            buckets = self._buckets_of(updates_df)
            merged_df = get_latest_rows(
                self._rows(version, buckets).unionByName(updates_df),
                self.key,
                self.order,
            )
            writer = (
                merged_df.withColumn("bucket", self._bucket())
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
            writer.options(**WRITE_OPTIONS).parquet(
                self._path(version + 1), mode="overwrite"
            )
        self._expire(buckets, version + 1)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If ``keys`` is given, return only matching rows and scan only their buckets."""
        version = self.version()
        if keys is None or not version:
            return self._rows(version)
        return (
            self._rows(version, self._buckets_of(keys))
            .join(keys, self.key, "left_semi")
            .select(*self._schema.names)
        )

    def unused_parts(self) -> list[str]:
        """List the partition directories that neither the current nor the previous version references."""
        previous_version = self.version() - 1
        history = (
            _versions_by_bucket(self._scan(), previous_version)
            if previous_version > 0
            else {}
        )
        return [
            self._path(version, bucket)
            for bucket in history
            for version in sorted(history[bucket])[:-1]
        ]

    def _has_width(self) -> bool:
        return exists(self._spark, self._width_file)

    def _bucket(self) -> Column:
        key_column = self.key[0]
        is_integral = isinstance(self._schema[key_column].dataType, IntegralType)
        raw_bucket = (
            expr(f"`{key_column}` div {self._ids_per_bucket}")
            if is_integral
            else xxhash64(key_column)
        )
        return pmod(zeroifnull(raw_bucket), self.MAX_BUCKETS)

    def _buckets_of(self, df: DataFrame) -> set[int]:
        return {bucket for [bucket] in df.select(self._bucket()).distinct().collect()}

    def _rows(self, version: int, buckets: set[int] | None = None) -> DataFrame:
        if not version:
            return read_parts(self._spark, self._schema, [])
        stored_df = self._scan()
        history = _versions_by_bucket(stored_df, version)
        latest_partitions = [
            f"{max(history[bucket])}/{bucket}"
            for bucket in history
            if buckets is None or bucket in buckets
        ]
        return stored_df.where(
            concat_ws("/", "version", "bucket").isin(latest_partitions)
        ).select(*self._schema.names)

    def _scan(self) -> DataFrame:
        return self._spark.read.schema(
            f"{self._schema.toDDL()}, version int, bucket int"
        ).parquet(self._folder)

    def _expire(self, rewritten_buckets: set[int], version: int) -> None:
        for path in self._superseded:
            remove_temp_dir(self._spark, path)
        replaced_versions = {
            bucket: old
            for bucket, old in self._own_versions.items()
            if bucket in rewritten_buckets
        }
        self._own_versions |= dict.fromkeys(rewritten_buckets, version)
        active_versions = set(self._own_versions.values())
        self._superseded = {
            self._path(old, bucket if old in active_versions else None)
            for bucket, old in replaced_versions.items()
        }

    def _path(self, version: int, bucket: int | None = None) -> str:
        return f"{self._folder}/version={version}" + (
            "" if bucket is None else f"/bucket={bucket}"
        )


def _versions_by_bucket(stored_df: DataFrame, max_version: int) -> dict[int, set[int]]:
    """Map each bucket to its versions up to ``max_version``, using Spark's file listing without opening any files."""
    history = defaultdict(set)
    for path in stored_df.inputFiles():
        version, bucket = map(
            int, re.search(r"version=(\d+)/bucket=(\d+)/[^/]+$", path).groups()
        )
        if version <= max_version:
            history[bucket].add(version)
    return history
