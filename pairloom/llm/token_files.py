"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

    FOLDER/shards/shard=N/kind=tokens/part-*   token ids: little-endian uint16, or uint32 if the vocabulary needs it
    FOLDER/shards/shard=N/kind=index/part-*    little-endian int64 pairs: (doc_id, end offset)
    FOLDER/manifest                            Parquet: each shard's files, sizes and base (global token offset)

Documents are sorted by id across shards. Like the token file, the index ends with one ``end_id``. This lets Spark's
text writer produce both using ``end_id`` as the line separator, so any file system the cluster supports works and
failed or retried tasks leave no partial output. The manifest is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from urllib.parse import unquote, urlsplit

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, lit, regexp_extract, when

from pairloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    chunk_by_size,
    slice_text_batches,
)
from pairloom.llm.documents import select_texts
from pairloom.llm.ragged import Ragged
from pairloom.llm.tokens import ENCODE_BYTES, ID_TYPE, Encoder
from pairloom.operators.skew import get_shuffle_partitions, with_prefix_sum
from pairloom.shipping import broadcast_object
from pairloom.sources.folders import WRITE_OPTIONS

# Start a new shard once the current one reaches this many tokens.
SHARD_TOKENS = 16 << 20
# Each write task reserves this many shard numbers, so they increase with document id but are not contiguous.
_NUMBERS_PER_TASK = 1 << 16
_TASKS_PER_LANE = 1 << 10


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode each document, append ``end_id``, write the shards to a new folder and return the manifest.

    A null or empty text is written as just ``end_id``, and empty input produces no shards. Rows with a null ``doc_id``
    are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored. A document is never truncated
    or split across shards. The write fails if the folder already contains shards.
    """
    spark = documents.sparkSession
    dtype = np.dtype("<u2" if max(encoder.size - 1, end_id) < 1 << 16 else "<u4")
    sorted_docs = (
        select_texts(documents)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    encode = partial(
        _encode_shard_records,
        encoder=broadcast_object(encoder),
        dtype=dtype,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    records = map_batches(
        sorted_docs, encode, "shard long, kind string, position long, record binary"
    )
    separator_options = {
        "lineSep": np.array(end_id, dtype).tobytes().decode("latin-1"),
        "encoding": "ISO-8859-1",
    }
    (
        records.sortWithinPartitions("shard", "kind", "position")
        .select("shard", "kind", col("record").cast("string"))
        .write.partitionBy("shard", "kind")
        .options(**WRITE_OPTIONS, **separator_options, maxRecordsPerFile=0)
        .text(f"{folder}/shards", compression="none")
    )

    def max_for_kind(kind: str, column: str) -> Column:
        return F.max(when(col("kind") == kind, col(column)))

    shards = (
        _load_shard_files(spark, folder)
        .groupBy("shard")
        .agg(
            max_for_kind("tokens", "file").alias("tokens_file"),
            max_for_kind("index", "file").alias("index_file"),
            lit(dtype.str).alias("dtype"),
            floor(max_for_kind("index", "length") / 16).alias("n_documents"),
            floor(max_for_kind("tokens", "length") / dtype.itemsize).alias("n_tokens"),
        )
    )
    bucket = floor(col("shard") / (_NUMBERS_PER_TASK * _TASKS_PER_LANE))
    manifest = with_prefix_sum(shards, "base", col("n_tokens"), bucket, ["shard"])
    manifest.write.options(**WRITE_OPTIONS).parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, use_mmap: bool | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian uint32 regardless of the stored dtype. With ``use_mmap`` (the default for
    ``file:`` paths), tasks memory-map the shards, so the folder must be mounted on the executors. Otherwise, Spark
    fetches one shard at a time.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    manifest_uri = urlsplit(manifest.inputFiles()[0])
    if manifest_uri.scheme == "file" if use_mmap is None else use_mmap:
        shards = manifest.repartition(get_shuffle_partitions(spark))
        root = unquote(manifest_uri.path).rsplit("/", 2)[0]
    else:
        contents = (
            _load_shard_files(spark, folder)
            .groupBy("shard")
            .pivot("kind", ["tokens", "index"])
            .agg(first("content"))
        )
        shards = manifest.join(contents, "shard")
        root = None
    return map_batches(
        shards,
        partial(_read_shard_documents, root=root),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def memory_map_shard(folder: str, entry: dict) -> tuple[np.ndarray, Ragged]:
    """Memory-map the shard for a manifest entry and return its document ids and token ids."""
    tokens, index = (
        np.memmap(f"{folder}/{entry[name]}", mode="r")
        for name in ("tokens_file", "index_file")
    )
    return _parse_shard(tokens, index, entry)


def _parse_shard(
    tokens: bytes | np.memmap, index: bytes | np.memmap, entry: dict
) -> tuple[np.ndarray, Ragged]:
    doc_ids, end_offsets = (
        np.frombuffer(index, "<i8", 2 * entry["n_documents"]).reshape(-1, 2).T
    )
    ids = np.frombuffer(tokens, entry["dtype"])
    if not len(ids) == end_offsets[-1] == entry["n_tokens"]:
        raise ValueError(
            f"{entry['tokens_file']} does not agree with its index and the manifest."
        )
    return doc_ids, Ragged(ids, np.append(0, end_offsets))


def _load_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{folder}/shards")
    )
    file, shard, kind = (
        regexp_extract("path", r"shards/shard=(\d+)/kind=(\w+)/[^/]+$", group)
        for group in range(3)
    )
    return files.select(
        file.alias("file"),
        shard.cast("long").alias("shard"),
        kind.alias("kind"),
        "length",
        "content",
    )


def _encode_shard_records(
    batches: Batches,
    encoder: Broadcast,
    dtype: np.dtype,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Columns]:
    """Yield a task's token and index records, each without the trailing ``end_id`` that the writer appends."""

    def encode_batches() -> Iterator[tuple[int, int, np.ndarray, Ragged]]:
        shard = TaskContext.get().partitionId() * _NUMBERS_PER_TASK
        position = 0
        for batch in slice_text_batches(batches, min(ENCODE_BYTES, shard_tokens)):
            if position >= shard_tokens:
                shard, position = shard + 1, 0
                if not shard % _NUMBERS_PER_TASK:
                    raise ValueError(
                        "A task has too many shards. Raise shard_tokens or the shuffle partitions."
                    )
            ids = encoder.value.encode(batch["text"]).ending_in(end_id).astype(dtype)
            yield shard, position, batch["doc_id"].to_numpy(), ids
            position += len(ids.values)

    for shard, shard_batches in groupby(
        encode_batches(), key=lambda encoded_batch: encoded_batch[0]
    ):
        index_chunks = []
        for _, position, doc_ids, ids in shard_batches:
            index_chunks.append(
                np.column_stack([doc_ids, position + ids.offsets[1:]])
                .astype("<i8")
                .tobytes()
            )
            yield [shard], ["tokens"], [position], [ids.values[:-1].tobytes()]
        yield [shard], ["index"], [0], [b"".join(index_chunks)]


def _read_shard_documents(batches: Batches, root: str | None) -> Iterator[Columns]:
    for batch in batches:
        for entry in batch.to_pylist():
            if root is None:
                doc_ids, ids = _parse_shard(entry["tokens"], entry["index"], entry)
            else:
                doc_ids, ids = memory_map_shard(root, entry)
            for start, stop in chunk_by_size(
                ids.lengths, BATCH_BYTES // np.dtype(ID_TYPE).itemsize
            ):
                offsets = ids.offsets[start : stop + 1]
                chunk = Ragged(
                    ids.values[offsets[0] : offsets[-1]], offsets - offsets[0]
                ).astype(ID_TYPE)
                yield doc_ids[start:stop], entry["base"] + offsets[
                    :-1
                ], chunk.lengths, chunk.to_binary()
