"""File and directory utilities for the cluster's shared file system."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark adds this marker to the output directory once a write has committed. Restarts rely on it.
SUCCESS_MARKER = "_SUCCESS"
# Always write the success marker and overwrite the whole directory, regardless of cluster defaults.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def make_unique_path(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the directory shared by all executors."""
    return (
        f"{(parent or _get_shared_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a shared temporary directory path for intermediate tables, and delete it on exit."""
    temp_dir = make_unique_path(spark, name)
    try:
        yield temp_dir
    finally:
        remove_temp_dir(spark, temp_dir)


@contextmanager
def draft_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a hidden staging directory path next to ``location``, on the same file system, and delete it on exit."""
    staging_dir = f"{locate(spark, location)[1].getParent().toString() or '.'}/.draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        remove_temp_dir(spark, staging_dir)


def remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a directory. Only use this on directories the caller named and created during this run."""
    fs, path = locate(spark, temp_dir)
    fs.delete(path, True)


def store(table: DataFrame, path: str, **options: object) -> DataFrame:
    """Write a table as Parquet and read it back, truncating lineage so executor loss never recomputes upstream work."""
    table.write.mode("overwrite").options(**WRITE_OPTIONS, **options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = locate(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = locate(spark, location)
    return fs.isFile(path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the success marker of a committed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, path = locate(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, path = locate(spark, location)
    return fs.makeQualified(path).depth()


def make_dir(spark: SparkSession, location: str) -> None:
    fs, path = locate(spark, location)
    fs.mkdirs(path)


def commit_path(spark: SparkSession, staging_path: str, location: str) -> None:
    """Rename a file or directory staged by the caller to ``location``, which must not already exist."""
    fs, path = locate(spark, location)
    if fs.exists(path) or not fs.rename(locate(spark, staging_path)[1], path):
        raise FileExistsError(
            f"{location} could not be made; another writer may have been first."
        )


def replace_file(spark: SparkSession, staging_path: str, location: str) -> None:
    """Move a staged file to ``location``, overwriting any existing file. Directories are never overwritten."""
    (fs, path), (_, source) = locate(spark, location), locate(spark, staging_path)
    if fs.isDirectory(path):
        raise IsADirectoryError(f"{location} is a folder.")
    if target := mounted_path(spark, location):
        os.replace(mounted_path(spark, staging_path), target)
        return
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        fs, source, path, rename_options
    )


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return a local path that Python can open, or None if the location is only accessible through Spark."""
    fs, path = locate(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_json(spark: SparkSession, location: str, value: object) -> None:
    """Atomically write a small value to a new JSON file."""
    fs, path = locate(spark, location)
    staging_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(staging_path, False)) as stream:
        stream.write(json.dumps(value).encode())
    commit_path(spark, staging_path.toString(), location)


def read_json(spark: SparkSession, location: str) -> object:
    fs, path = locate(spark, location)
    with closing(fs.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def get_fingerprint(spark: SparkSession, location: str) -> list:
    """Return the full path, size and modification time of a file or directory, for change detection."""
    fs, path = locate(spark, location)
    status = fs.getFileStatus(path)
    return [
        str(status.getPath()),
        fs.getContentSummary(path).getLength(),
        status.getModificationTime(),
    ]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairloom-"))
    return sc.getCheckpointDir()


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
