"""Concatenate Spark part files into a single file."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from pairloom.sources.folders import locate, mounted_path, replace_file

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.\w+")


def list_part_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a mapping of path to size for the non-empty part files in ``folder``, in row order."""
    fs, path = locate(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen() for status in fs.listStatus(path)
    }
    sort_keys = {
        name: tuple(map(int, match.groups()))
        for name in sizes
        if (match := _PART_NAME.fullmatch(name))
    }
    return {
        f"{folder}/{name}": sizes[name]
        for name in sorted(sort_keys, key=sort_keys.get)
        if sizes[name]
    }


def concat_files(spark: SparkSession, parts: Mapping[str, int], location: str) -> None:
    """Concatenate staged part files (see ``list_part_files``) and atomically move the result to ``location``.

    On a mounted file system, each task copies a part to its own byte range. File systems with native concat, such as
    HDFS, copy no data. All others accept only one output stream per file, so the driver has to copy the parts.
    """
    fs, path = locate(spark, location)
    merged_path = f"{next(iter(parts))}.joined"
    if mounted_path(spark, location):
        _copy_in_tasks(spark, parts, merged_path)
    elif fs.hasPathCapability(path, _CONCAT_CAPABILITY):
        merged_path, *remaining_parts = parts
        _concat_blocks(spark, remaining_parts, merged_path)
    else:
        _copy_as_stream(spark, parts, merged_path)
    if fs.getFileStatus(locate(spark, merged_path)[1]).getLen() != sum(parts.values()):
        raise OSError(f"The joined file for {location} is not as long as its parts.")
    replace_file(spark, merged_path, location)


def _copy_in_tasks(
    spark: SparkSession, parts: Mapping[str, int], location: str
) -> None:
    """Copy the parts in parallel. Tasks are idempotent: a retry writes the same bytes at the same offset."""
    target, *sources = (mounted_path(spark, path) for path in (location, *parts))
    *offsets, total_size = accumulate(parts.values(), initial=0)
    with open(target, "xb") as file:
        file.truncate(total_size)

    def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["source"], "rb") as source_file, open(
                    target, "r+b"
                ) as target_file:
                    target_file.seek(part["offset"])
                    shutil.copyfileobj(source_file, target_file)
            yield batch

    tasks_df = spark.createDataFrame(
        pa.table({"source": sources, "offset": offsets})
    ).repartition(len(sources))
    tasks_df.mapInArrow(copy_parts, tasks_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()


def _concat_blocks(spark: SparkSession, parts: Sequence[str], location: str) -> None:
    if parts:
        fs, path = locate(spark, location)
        sources = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(parts)
        )
        sources[:] = [source for _, source in _resolve_paths(spark, parts)]
        fs.concat(path, sources)


def _copy_as_stream(spark: SparkSession, parts: Iterable[str], location: str) -> None:
    fs, path = locate(spark, location)
    with closing(fs.create(path, False)) as output_stream:
        for source_fs, source in _resolve_paths(spark, parts):
            with closing(source_fs.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


def _resolve_paths(spark: SparkSession, locations: Iterable[str]) -> Iterator[tuple]:
    return (locate(spark, location) for location in locations)
