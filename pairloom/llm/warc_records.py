"""Read and write individual WARC (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

RESPONSE, REVISIT = "response", "revisit"
# Fault codes for invalid records.
BAD_GZIP = "gzip"
TRUNCATED = "truncated"
OVERSIZED = "oversized"
BAD_FRAMING = "framing"
BAD_BLOCK_DIGEST = "block_digest"
BAD_PAYLOAD_DIGEST = "payload_digest"

MAX_MEMBER_BYTES = 1 << 30

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate's maximum compression ratio is about 1000:1, which bounds the decompressed size of each chunk.
_READ_CHUNK_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record from the gzip member of ``length`` bytes at ``offset``. Header names in ``fields`` are lowercase."""

    offset: int
    length: int
    fault: str | None
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def format_digest(sha256: bytes) -> str:
    return f"sha256:{sha256.hex()}"


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a gzip member, omitting fields set to None and adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha256(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**fields, **block_fields}.items()
            if value is not None
        ),
    ]
    return compress_gzip_member(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    )


def compress_gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, wbits=_GZIP)


def read_records(
    archive: BinaryIO, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[Record]:
    """Stream the records of an archive, holding one gzip member in memory at a time.

    A corrupt member yields one record with ``fault`` set, and reading resumes at the next gzip header.
    """
    while True:
        offset = archive.tell()
        data, fault = _decompress_member(archive, max_member_bytes)
        if archive.tell() == offset:
            return
        if fault in (BAD_GZIP, TRUNCATED):
            _seek_member(archive, offset + 1)
        location = offset, archive.tell() - offset
        yield from (
            [Record(*location, fault)]
            if fault
            else (Record(*location, *parsed) for parsed in _parse_records(data))
        )


def _decompress_member(archive: BinaryIO, limit: int) -> tuple[bytes, str | None]:
    """Incrementally decompress one gzip member and position the stream at its end. zlib verifies its CRC and size."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (chunk := archive.read(_READ_CHUNK_BYTES)):
            return b"", TRUNCATED
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return b"", BAD_GZIP
        size += len(parts[-1])
        if size > limit:
            parts.clear()
    archive.seek(archive.tell() - len(decompressor.unused_data))
    return b"".join(parts), OVERSIZED if size > limit else None


def _seek_member(archive: BinaryIO, start: int) -> None:
    while True:
        archive.seek(start)
        chunk = archive.read(_READ_CHUNK_BYTES)
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(start + magic_offset)
        if magic_offset >= 0 or len(chunk) < _READ_CHUNK_BYTES:
            return
        start += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_records(
    data: bytes,
) -> Iterator[tuple[str | None, dict[str, str], bytes | None]]:
    """Yield (fault, fields, payload) for each record in a member. Content-Length alone determines where a block ends."""
    start = 0
    while start < len(data):
        header_end = data.find(_BLANK_LINE, start)
        fields = (
            _parse_header_fields(data[start:header_end])
            if header_end > 0 and data.startswith(b"WARC/", start)
            else {}
        )
        length = parse_int64(fields.get("content-length"))
        block_start = header_end + len(_BLANK_LINE)
        if (
            length is None
            or length < 0
            or not data.startswith(_BLANK_LINE, block_start + length)
        ):
            yield BAD_FRAMING, fields, None
            return
        block = data[block_start : block_start + length]
        start = block_start + length + len(_BLANK_LINE)
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        if not _digest_matches(fields.get("warc-block-digest"), block):
            yield BAD_BLOCK_DIGEST, fields, None
        elif fields.get("warc-type") == REVISIT:
            yield None, fields, None
        elif not _digest_matches(fields.get("warc-payload-digest"), payload):
            yield BAD_PAYLOAD_DIGEST, fields, None
        else:
            yield None, fields, payload


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    try:
        return number if -(1 << 63) <= (number := int(text)) < 1 << 63 else None
    except (TypeError, ValueError):
        return None


def _parse_header_fields(head: bytes) -> dict[str, str]:
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _digest_matches(declared_digest: str | None, data: bytes) -> bool:
    """Check ``data`` against a hex or Base32 digest. A missing digest passes; an unknown algorithm fails."""
    if declared_digest is None:
        return True
    algorithm, _, value = declared_digest.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
