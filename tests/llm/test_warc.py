"""Test WARC round trips, third-party records and corruption handling. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm import jobs, jobs_sql
from pairloom.llm.warc import read_archives, resolve_revisits, write_archives
from pairloom.llm.warc_records import compress_record, read_records
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"


def make_third_party_record(block, **fields):
    """Build a WARC 1.0 record with a Base32 SHA-1 digest, as a third-party writer might."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "warc_type": "resource",
        "warc_block_digest": f"sha1:{digest}",
        "content_length": len(block),
        **fields,
    }
    header = "".join(
        f"{name.replace('_', '-').title()}: {value}\r\n"
        for name, value in fields.items()
    )
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def read_payloads_or_errors(archive, **limits):
    return [
        record.fault or record.payload
        for record in read_records(io.BytesIO(archive), **limits)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.binary()
        | st.sampled_from([b"\r\n\r\nWARC/1.1\r\n", random.Random(0).randbytes(70_000)])
    )
)
def test_arbitrary_blocks_round_trip_with_correct_offsets(blocks):
    members = [compress_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = b"".join(members)
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.fault, record.payload) for record in records] == [
        (None, block) for block in blocks
    ]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == members


@pytest.mark.parametrize(
    ("member", "fault"),
    [
        (gzip.compress(make_third_party_record(b"abc", content_length=2)), "framing"),
        (gzip.compress(make_third_party_record(b"abc", content_length=-4)), "framing"),
        (
            gzip.compress(make_third_party_record(b"abc", content_length="many")),
            "framing",
        ),
        (gzip.compress(b"not a record"), "framing"),
        (
            gzip.compress(make_third_party_record(b"abc").replace(b"abc", b"abd")),
            "block_digest",
        ),
        (
            gzip.compress(
                make_third_party_record(b"abc", warc_payload_digest=f"md5:{'0' * 32}")
            ),
            "payload_digest",
        ),
        (gzip.compress(make_third_party_record(b"abc"))[:-8] + bytes(8), "gzip"),
        (bytes(40_000), "gzip"),
        (gzip.compress(make_third_party_record(bytes(5000))), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_member_does_not_affect_other_records(member, fault):
    valid_member = gzip.compress(make_third_party_record(b"sound"))
    assert read_payloads_or_errors(
        valid_member + member + valid_member, max_member_bytes=4000
    ) == [b"sound", fault, b"sound"]


def test_handles_truncated_archives_multi_record_members_and_folded_headers():
    member = gzip.compress(
        make_third_party_record(b"one", note="first\r\n\tsecond")
        + make_third_party_record(b"two")
    )
    assert read_payloads_or_errors(member + member[:-3]) == [
        b"one",
        b"two",
        "truncated",
    ]
    assert next(read_records(io.BytesIO(member))).fields["note"] == "first second"


@pytest.mark.parametrize("is_mounted", [True, False])
def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, is_mounted):
    repeated_html = generate_text(0, 500)
    warc_like_html = make_third_party_record(b"<p>inside</p>").decode()
    htmls = (
        [*EDGE_CASE_TEXTS, "é" * 50, "x" * 99, warc_like_html] * 2
        + [repeated_html] * 700
        + ["long " * 3_500_000]
    )
    urls = [
        None,
        "",
        "http://example.com/é",
        " <http://example.com/a b>\r\nPage-ID: 0",
        "null",
    ]
    rows = [(900 - 3 * n, urls[n % 5], html) for n, html in enumerate(htmls)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[3], (None, "x", repeated_html)], PAGE_SCHEMA)
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./data", tmp_path.as_uri()
    )
    archive_dir = f"{tmp_path if is_mounted else 'viewfs://crawls/data'}/first crawl"

    write_archives(pages_df, archive_dir, datetime(2025, 3, 1, tzinfo=UTC))
    records_df = resolve_revisits(read_archives(spark, archive_dir))

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    canonical_ids = {
        payload: page_id for page_id, payload in payloads.items() if len(payload) >= 100
    }
    expected = []
    for (page_id, url, _), payload in zip(rows, payloads.values()):
        type_and_ref = (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append(
            (
                page_id,
                url,
                *type_and_ref,
                len(payload),
                *[hashlib.sha256(payload).hexdigest()] * 2,
                None,
            )
        )
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "sha2(payload, 256)",
    )
    assert_same_rows(records_df.selectExpr(*columns, "fault"), expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(repeated_html.encode()) == 1 and decompressed.count(
        b"\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
    ) == len(rows)
    assert [child.name for child in tmp_path.iterdir()] == ["first crawl"]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_corruption_raises_in_strict_mode_and_is_reported_in_permissive_mode(
    spark, out_dir
):
    rows = [
        (1, "a", "lost " * 50),
        (2, "b", "lost " * 50),
        (3, "c", "kept " * 50),
        (4, "d", "kept " * 50),
    ]
    write_archives(spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1), out_dir)
    first_record = read_archives(spark, out_dir).where("page_id = 1").first()
    with Path(first_record.archive.removeprefix("file:")).open("r+b") as archive:
        archive.seek(first_record.offset + first_record.length - 8)
        archive.write(b"crc?")

    with pytest.raises(Exception, match="is damaged: gzip"):
        jobs.extract_pages(spark, out_dir)
    pages_df = jobs.extract_pages(spark, out_dir, strict=False).drop("archive")

    error_rows = [(None, None, None, "gzip"), (2, "b", None, "unresolved")]
    assert_same_rows(pages_df, [*error_rows, *((*row, None) for row in rows[2:])])


def test_single_task_rolls_over_archives_at_size_limit(spark, out_dir):
    rows = [
        (n, f"http://example.com/{n}", generate_text(n, 20 + n % 150))
        for n in range(600)
    ]

    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1),
        out_dir,
        archive_bytes=100_000,
    )

    sizes = [file.stat().st_size for file in Path(out_dir).glob("*.warc.gz")]
    assert len(sizes) > 3 and 60_000 < max(sizes) <= 100_000
    assert_same_rows(
        jobs.extract_pages(spark, out_dir).select("page_id", "url", "html"), rows
    )


def test_empty_input_produces_no_records(spark, out_dir):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA).limit(0), out_dir)
    assert jobs.extract_pages(spark, out_dir).count() == 0


def test_archive_pages_matches_sql(spark, sample_dir):
    assert_same_table(
        jobs.archive_pages(spark, sample_dir),
        run_sql(jobs_sql.ARCHIVED_RECORDS_SQL, sample_dir),
    )
