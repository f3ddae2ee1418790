"""Parquet directories bucketed by a key, so that Spark can join them on that key without a shuffle.

Spark only gets bucketing metadata from its catalog, so each directory is temporarily registered as an external table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairloom.sources.folders import WRITE_OPTIONS, locate

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing configuration. A directory must be read with the same ``key`` and ``count`` it was written with."""

    spark: SparkSession
    key: str
    count: int

    def write(self, table: DataFrame, path: str, **options: object) -> None:
        writer = table.write.bucketBy(self.count, self.key).options(
            **WRITE_OPTIONS | options
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", "overwrite", path=self._in_full(path))

    def write_in_turn(
        self, tables: Sequence[DataFrame], path: str, **options: object
    ) -> None:
        """Write several tables to one directory sequentially. Only the last write creates the ``_SUCCESS`` marker."""
        for table_no, table in enumerate(tables, start=1):
            writer_options = (
                WRITE_OPTIONS
                | options
                | (_NO_SUCCESS_MARKER_OPTIONS if table_no < len(tables) else {})
            )
            if table_no == 1:
                self.write(table, path, **writer_options)
            else:
                with self._listed(path, table.schema.toDDL(), writer_options) as name:
                    table.write.insertInto(name)

    def read(self, path: str, schema: str) -> DataFrame:
        with self._listed(path, schema, {}) as name:
            return self.spark.table(name)

    @contextmanager
    def _listed(
        self, path: str, schema: str, options: Mapping[str, object]
    ) -> Iterator[str]:
        options_sql = ", ".join(
            f"{_quote_sql_literal(key)} {_quote_sql_literal(value)}"
            for key, value in options.items()
        )
        source = f"parquet OPTIONS ({options_sql})" if options else "parquet"
        bucket_clause = f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS"
        location = _quote_sql_literal(self._in_full(path))
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING {source} {bucket_clause} LOCATION {location}"
            )
            yield name

    def _in_full(self, location: str) -> str:
        """Return the fully qualified path, since the catalog resolves relative paths against the warehouse."""
        file_system, path = locate(self.spark, location)
        return file_system.makeQualified(path).toString()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        name = f"pairloom_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
