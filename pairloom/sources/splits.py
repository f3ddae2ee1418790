"""Datasets with named splits, stored as one ``split=NAME`` partition per split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pairloom.sources import csv_files
from pairloom.sources.csv_tables import CsvTable
from pairloom.sources.folders import WRITE_OPTIONS, is_complete
from pairloom.sources.tables import require_columns

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAINING_SPLITS = (TRAIN, VALIDATION)


def filter_splits(
    table: DataFrame, split_names: Sequence[str] = TRAINING_SPLITS
) -> DataFrame:
    """Filter to the given splits. If the dataset is partitioned by split, the other partitions are pruned."""
    return require_columns(table, ["split"]).where(col("split").isin(*split_names))


@dataclass(frozen=True)
class SplitDataset:
    """A dataset partitioned by split. Its schema includes ``split`` and is explicit, so empty datasets can be read."""

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: Literal["parquet", "csv"] = "parquet"
    multi_line: bool = True

    def write(self, table: DataFrame) -> None:
        """Write all splits in one pass, overwriting the whole dataset."""
        self._writer(table).partitionBy("split").save(self.path)

    def replace_split(self, name: str, df: DataFrame) -> None:
        """Overwrite one split's partition, even if ``df`` is empty, leaving the other partitions untouched."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a plain split name.")
        self._writer(df.drop("split")).save(f"{self.path}/split={name}")

    def read(self, *split_names: str) -> DataFrame:
        """Read the given splits, or all splits if none are specified."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        options = (
            csv_files.read_options(self.multi_line, keep_empty=True)
            if self.file_format == "csv"
            else {}
        )
        df = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**options)
            .load(self.path)
        )
        if split_names:
            df = filter_splits(df, split_names)
        # Partition directory names cannot hold an empty value, so Spark reads an empty split name back as null.
        return df.fillna({"split": ""}).select(*schema.names)

    def is_complete(self) -> bool:
        return is_complete(self.spark, self.path)

    def _writer(self, table: DataFrame) -> DataFrameWriter:
        n_columns = len(set(table.columns) - {"split"})
        options = (
            csv_files.write_options(n_columns)
            if self.file_format == "csv"
            else WRITE_OPTIONS
        )
        return table.write.format(self.file_format).mode("overwrite").options(**options)


def write_splits(
    table: DataFrame, path: str, file_format: Literal["parquet", "csv"] = "parquet"
) -> SplitDataset:
    """Write a table partitioned by ``split`` and return the stored dataset."""
    dataset = SplitDataset(table.sparkSession, path, table.schema, file_format)
    dataset.write(table)
    return dataset


def read_csv_splits(
    spark: SparkSession,
    split_paths: Mapping[str, str],
    required: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read and union one CSV file or directory per split. Each uses its own header, so column order may differ.

    Only columns common to all splits are kept. Each file is read by multiple tasks. Disable ``multi_line`` if values
    contain no line breaks, so Spark's built-in reader can split the files without staging them first.
    """
    tables = {
        name: require_columns(CsvTable(spark, path), required, path)
        for name, path in split_paths.items()
    }
    split_dfs = []
    for name, table in tables.items():
        df = (
            table.read(keep_empty=True)
            if multi_line
            else csv_files.read_csv(spark, table.path, False, True)
        )
        split_dfs.append(df.withColumn("split", lit(name)))
    extra_columns = {
        name
        for df in split_dfs
        for name in df.columns
        if any(name not in other.columns for other in split_dfs)
    }
    return reduce(DataFrame.unionByName, (df.drop(*extra_columns) for df in split_dfs))
