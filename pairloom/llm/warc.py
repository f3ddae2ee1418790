"""Read and write web pages as folders of WARC archives with deduplicated payloads.

Each task writes archives of bounded size and reads one archive at a time. Only digests are shuffled to find duplicates,
and only record ids to resolve them.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from pairloom.llm import warc_records
from pairloom.llm.batches import BATCH_BYTES, Batches, Columns, map_batches
from pairloom.llm.documents import deduplicate_by_key
from pairloom.llm.staging import Stage, keep, staging
from pairloom.llm.warc_records import MAX_MEMBER_BYTES, RESPONSE, REVISIT, Record
from pairloom.operators.layout import broadcast_if_small, repartition_if_small
from pairloom.operators.skew import join_salted
from pairloom.sources.folders import (
    WRITE_OPTIONS,
    draft_folder,
    exists,
    make_dir,
    mounted_path,
    commit_path,
)
from pairloom.sources.joined_files import list_part_files
from pairloom.sources.tables import require_columns

# For payloads below this size, a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Bounded because a read task may have to hold a whole archive in memory.
ARCHIVE_BYTES = 128 << 20
# Fault code for a revisit whose response is missing, is corrupt or has a different digest.
UNRESOLVED = "unresolved"

# The standard WARC profile for a revisit identified by its payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = (
    "archive string, offset long, length long, fault string, record_type string, record_id string, page_id long, "
    "url string, date string, refers_to_id string, declared_digest string, payload_bytes long, payload_digest string, "
    "payload binary"
)
_ROW_BYTES = 1024
# Spark's writer can limit rows per file but not bytes, so each row is a size-bounded chunk of gzip members.
_CHUNKS_PER_ARCHIVE = 32


class CorruptArchiveError(ValueError):
    """A record of an archive cannot be decompressed or framed, or does not agree with its digests."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new ``folder``.

    The payload is the UTF-8 encoded HTML, of any length; null is treated as empty. Among duplicate payloads of at least
    ``min_revisit_bytes``, the page with the smallest id is written as a response and the rest as revisits. Every URL,
    including null, round-trips exactly. Rows with a null id are dropped, the rest are deduplicated by id, and extra
    columns are ignored. Empty input produces a folder with no archives. The folder must not already exist, and becomes
    visible only once the write is complete.

    Regardless of partition size, no archive exceeds ``archive_bytes`` unless individual compressed records are larger
    than 1/32 of that limit. Records are never split.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    require_columns(pages, ["page_id", "url", "html"], "The table of pages")
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    unique_pages = repartition_if_small(
        deduplicate_by_key(typed_pages, "page_id", "html")
    ).select("page_id", "url", payload)
    builder = _WarcRecordBuilder(
        uuid.uuid4(),
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    with staging(spark, "payload-digests") as stage, draft_folder(
        spark, folder
    ) as temp_folder:
        revisits = stage(_find_revisits(unique_pages, min_revisit_bytes, stage))
        responses = unique_pages.join(
            broadcast_if_small(revisits.select("page_id")), "page_id", "left_anti"
        )
        build_chunks = partial(
            builder.bundles, limit=archive_bytes // _CHUNKS_PER_ARCHIVE
        )
        chunks = map_batches(
            responses.unionByName(revisits, allowMissingColumns=True),
            build_chunks,
            "bundle binary",
        )
        # Spark's text writer supports every storage backend and discards the output of failed task attempts.
        # The line separator restores the last byte of each chunk's final gzip member.
        lines = chunks.select(col("bundle").cast("string"))
        writer = lines.write.options(
            **WRITE_OPTIONS, maxRecordsPerFile=_CHUNKS_PER_ARCHIVE
        )
        writer.text(f"{temp_folder}/parts", lineSep="\0", compression="none")
        _commit_archives(spark, temp_folder, folder)


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    strict: bool = True,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """Recursively read ``*.warc.gz`` files from any WARC writer, verifying digests and returning one row per record.

    ``archive``, ``offset`` and ``length`` locate the record's gzip member. ``payload_bytes``, ``payload_digest`` (hex
    SHA-256) and, if ``payloads`` is true, ``payload`` describe the record's own payload, so they are null for revisits.
    Payloads are returned as stored, without decoding any HTTP encoding.

    A record that is corrupt or exceeds ``max_member_bytes`` raises ``CorruptArchiveError``. If ``strict`` is false, it
    produces a row with ``fault`` set instead. For a mounted folder, each task holds one record in memory at a time. For
    other storage, Spark loads one whole archive at a time, so each must be under 2 GB.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = (
        files.select("path")
        if mounted_path(spark, folder)
        else files.select("path", "content")
    )
    return map_batches(
        files,
        partial(
            _read_archive_batches,
            payloads=payloads,
            strict=strict,
            limit=max_member_bytes,
        ),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits with payload columns filled in, and each revisit's original page in ``refers_to``.

    A revisit takes these values from the valid response matching its referenced record id and digest. If there is no
    match, its fault is ``UNRESOLVED``. Corrupt records are retained because they may have been pages.
    """
    record_type = col("record_type")
    records = keep(
        records.where(record_type.isin(RESPONSE, REVISIT) | isnotnull("fault")),
        "warc-records",
    )
    responses = records.where(~record_type.eqNullSafe(REVISIT))
    revisits = records.where(record_type == REVISIT)
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    join_keys = ["refers_to_id", "declared_digest"]
    valid_responses = responses.where("fault IS NULL").withColumn(
        "refers_to_id", col("record_id")
    )
    original = F.min(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
        "original"
    )
    originals = (
        valid_responses.join(
            revisits.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(original)
    )
    resolved = join_salted(
        revisits.drop(*payload_cols),
        originals.select(*join_keys, "original.*"),
        join_keys,
        "left",
    )
    fault = coalesce("fault", when(isnull("payload_digest"), UNRESOLVED))
    return responses.unionByName(
        resolved.withColumn("fault", fault), allowMissingColumns=True
    )


def _find_revisits(pages: DataFrame, min_bytes: int, stage: Stage) -> DataFrame:
    """Return pages that duplicate the payload of a page with a smaller id, with the lowest-id page as ``original``."""
    digest = unhex(sha2("payload", 256)).alias("digest")
    n_bytes = octet_length("payload")
    digests = stage(
        pages.where(n_bytes >= min_bytes).select(
            "page_id", "url", digest, n_bytes.alias("n_bytes")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    return join_salted(digests, originals.where("n > 1").drop("n"), "digest").where(
        "page_id > original.page_id"
    )


def _commit_archives(spark: SparkSession, temp_folder: str, folder: str) -> None:
    make_dir(spark, f"{temp_folder}/archives")
    for index, part_file in enumerate(list_part_files(spark, f"{temp_folder}/parts")):
        commit_path(
            spark, part_file, f"{temp_folder}/archives/pages-{index:06d}.warc.gz"
        )
    commit_path(spark, f"{temp_folder}/archives", folder)


@dataclass(frozen=True)
class _WarcRecordBuilder:
    """Build compressed WARC records from pages.

    Record ids are derived from page ids, so revisits need no lookup and a retried task writes identical bytes.
    """

    namespace: uuid.UUID
    date: str

    def bundles(self, batches: Batches, limit: int) -> Iterator[Columns]:
        """Yield chunks of the pages' gzip members, omitting each chunk's trailing zero byte.

        A gzip member ends with the most significant byte of its uncompressed size, which is nearly always zero. A
        record of 16 MiB or more is followed by an empty member so that it also ends in zero.
        """
        members = (
            self._member(**page) for batch in batches for page in batch.to_pylist()
        )
        zero_terminated = (
            member + warc_records.compress_gzip_member(b"") if member[-1] else member
            for member in members
        )
        yield from ([[chunk[:-1]]] for chunk in _chunk_members(zero_terminated, limit))

    def _member(
        self,
        page_id: int,
        url: str | None,
        payload: bytes | None,
        digest: bytes,
        n_bytes: int,
        original: dict | None,
    ) -> bytes:
        target_uri = _build_target_uri(page_id, url)
        fields = {
            "WARC-Type": REVISIT if original else RESPONSE,
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": warc_records.format_digest(
                digest or hashlib.sha256(payload).digest()
            ),
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
            "Page-URL": None if target_uri == url else json.dumps(url),
        }
        if not original:
            return warc_records.compress_record(
                fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
            )
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _build_target_uri(**original),
            "WARC-Refers-To-Date": self.date,
            "WARC-Truncated": "length",
        }
        return warc_records.compress_record(
            fields | revisit_fields, _HTTP_HEADER_TEMPLATE % n_bytes
        )

    def _record_id(self, page_id: int) -> str:
        return f"<{uuid.uuid5(self.namespace, str(page_id)).urn}>"


def _chunk_members(members: Iterable[bytes], limit: int) -> Iterator[bytes]:
    """Concatenate gzip members into chunks of at most ``limit`` bytes. An oversized member gets its own chunk."""
    chunk = bytearray()
    for member in members:
        if chunk and len(chunk) + len(member) > limit:
            yield bytes(chunk)
            chunk.clear()
        chunk += member
    if chunk:
        yield bytes(chunk)


def _build_target_uri(page_id: int, url: str | None) -> str:
    """Build the target URI, percent-encoding unsafe characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f<>]",
        lambda match: quote(match[0]),
        url or f"urn:page:{page_id}",
    )


def _read_archive_batches(
    batches: Batches, payloads: bool, strict: bool, limit: int
) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for path, record in _iter_archive_records(batches, limit):
        if record.fault and strict:
            raise CorruptArchiveError(
                f"The record at byte {record.offset} of {path} is damaged: {record.fault}."
            )
        rows.append(
            (
                path,
                *_extract_record_metadata(record),
                record.payload if payloads else None,
            )
        )
        n_bytes += _ROW_BYTES + len(rows[-1][-1] or b"")
        if n_bytes >= BATCH_BYTES:
            yield list(zip(*rows))
            rows, n_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _iter_archive_records(batches: Batches, limit: int) -> Iterator[tuple[str, Record]]:
    for batch in batches:
        for file in batch.to_pylist():
            path = file["path"]
            with (
                io.BytesIO(file["content"])
                if "content" in file
                else open(path.partition(":")[2], "rb")
            ) as archive:
                yield from (
                    (path, record)
                    for record in warc_records.read_records(archive, limit)
                )


def _extract_record_metadata(record: Record) -> tuple:
    fields, payload = record.fields, record.payload
    return (
        *(
            record.offset,
            record.length,
            record.fault,
            fields.get("warc-type"),
            fields.get("warc-record-id"),
        ),
        *(
            warc_records.parse_int64(fields.get("page-id")),
            _extract_url(fields),
            fields.get("warc-date"),
        ),
        *(fields.get("warc-refers-to"), fields.get("warc-payload-digest")),
        *(
            (None, None)
            if payload is None
            else (len(payload), hashlib.sha256(payload).hexdigest())
        ),
    )


def _extract_url(fields: dict[str, str]) -> str | None:
    """Return the exact URL from ``Page-URL``, falling back to the target URI stripped of WARC 1.0 angle brackets."""
    with suppress(KeyError, ValueError):
        if isinstance(exact_url := json.loads(fields["page-url"]), str | None):
            return exact_url
    return fields.get("warc-target-uri", "").strip("<>") or None
