"""Test the cached encoder, token files and token totals against the reference tokenizer."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer, models

from pairloom.llm import jobs
from pairloom.llm.token_files import (
    memory_map_shard,
    read_token_files,
    write_token_files,
)
from pairloom.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from pairloom.llm.tokens import Encoder, WordCache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, load, write_tables


@pytest.fixture(scope="module", params=[jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY])
def forgetful_encoder(request):
    encoder = Encoder(request.param)
    encoder._cache = WordCache(max_bytes=2000)
    return encoder


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text()
        | st.text("aS's.,1 \n\t\u00a0\u2003\u0301é\x1c"),
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    expected = [
        forgetful_encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        forgetful_encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
        == expected
    )


def test_encodes_full_text_when_vocabulary_has_multi_word_tokens(tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "new york": 1}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    assert Encoder(str(tmp_path / "phrases.json")).encode(
        pa.array(["new york"])
    ).values.tolist() == [1]


def expected_documents(texts_by_id, end_id):
    token_arrays = [
        np.array([*ids, end_id], "<u4")
        for ids in get_reference_token_ids(jobs.BYTE_VOCABULARY, texts_by_id.values())
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(texts_by_id, offsets, token_arrays)
    ]


class TestTokenFiles:
    @pytest.mark.parametrize(("end_id", "dtype"), [(50_256, "<u2"), (70_000, "<u4")])
    def test_shards_form_contiguous_array_and_round_trip(
        self, spark, tmp_path, end_id, dtype
    ):
        texts = [
            *EDGE_CASE_TEXTS,
            generate_text(0, 100_000),
            *(generate_text(seed, 90) for seed in range(60)),
        ]
        output_dir = f"{tmp_path}/a b"
        expected = expected_documents(dict(enumerate(texts)), end_id)

        manifest_df = write_token_files(
            make_documents_df(spark, texts),
            output_dir,
            Encoder(jobs.BYTE_VOCABULARY),
            end_id,
            1000,
        )

        entries = [row.asDict() for row in manifest_df.orderBy("shard").collect()]
        all_tokens = np.concatenate(
            [
                np.fromfile(f"{output_dir}/{entry['tokens_file']}", dtype)
                for entry in entries
            ]
        )
        assert len(entries) > 8 and all_tokens.astype("<u4").tobytes() == b"".join(
            row[3] for row in expected
        )
        assert [
            doc_id
            for entry in entries
            for doc_id in memory_map_shard(output_dir, entry)[0]
        ] == list(range(len(texts)))
        for use_mmap in (True, False):
            assert_same_rows(read_token_files(spark, output_dir, use_mmap), expected)

        Path(output_dir, entries[0]["tokens_file"]).write_bytes(b"\0" * 4)
        with pytest.raises(ValueError, match="does not agree"):
            memory_map_shard(output_dir, entries[0])

    def test_worker_crash_leaves_no_partial_files(self, spark, out_dir):
        class CrashingEncoder(Encoder):
            def encode(self, texts):
                if (
                    "fatal" in texts.to_pylist()
                    and TaskContext.get().attemptNumber() == 0
                ):
                    os._exit(1)
                return super().encode(texts)

        texts = [*(generate_text(seed, 90) for seed in range(60)), "fatal"]
        manifest_df = write_token_files(
            make_documents_df(spark, texts),
            out_dir,
            CrashingEncoder(jobs.BYTE_VOCABULARY),
            2,
            500,
        )
        assert_same_rows(
            read_token_files(spark, out_dir),
            expected_documents(dict(enumerate(texts)), 2),
        )
        assert (
            len(list(Path(out_dir, "shards").rglob("part-*")))
            == 2 * manifest_df.count()
        )

    def test_handles_empty_input_and_rejects_overwrite(self, spark, out_dir):
        encoder = Encoder(jobs.BYTE_VOCABULARY)
        assert (
            write_token_files(make_documents_df(spark, []), out_dir, encoder, 2).count()
            == 0
        )
        assert read_token_files(spark, out_dir).count() == 0
        with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
            write_token_files(make_documents_df(spark, []), out_dir, encoder, 2)

    def test_export_job_reports_offsets_lengths_and_checksums(self, spark, tiny_dir):
        texts_by_id = dict(
            sorted((row["doc_id"], row["text"]) for row in load(tiny_dir, "documents"))
        )
        expected = [
            (*row, zlib.crc32(token_bytes))
            for *row, token_bytes in expected_documents(texts_by_id, 2)
        ]
        assert_same_rows(jobs.export_token_files(spark, tiny_dir), expected)


class TestLedger:
    COUNTS = "tokenizer string, source string, lang string, n_bytes long, n_tokens long"

    def test_counts_bytes_and_tokens_for_edge_case_documents(self, spark):
        texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
        encoder = Encoder(jobs.BYTE_VOCABULARY)
        counts_df = count_tokens(make_documents_df(spark, texts), encoder).select(
            "doc_id", "n_bytes", "n_tokens"
        )
        expected = zip(texts, get_reference_token_ids(jobs.BYTE_VOCABULARY, texts))
        assert_same_rows(
            counts_df,
            [
                (i, len((text or "").encode()), len(ids))
                for i, (text, ids) in enumerate(expected)
            ],
        )

    def test_commits_are_atomic_idempotent_and_snapshotted(self, spark, out_dir):
        def make_counts_df(*rows):
            return spark.createDataFrame(rows, self.COUNTS).coalesce(1)

        ledger = TokenLedger(spark, out_dir, snapshot_every=3)
        web_row = ("v1", "web", "en", 30, 10)
        book_row = ("v1", "book", "de", 9, 4)
        null_row = ("v1", None, None, None, None)
        updates_df = update_deltas(
            make_counts_df(web_row), make_counts_df(("v2", "web", "en", 30, 8))
        )
        assert ledger.totals().count() == 0

        assert ledger.commit(
            "day/1", insert_deltas(make_counts_df(web_row, web_row, book_row, null_row))
        )
        with pytest.raises(Exception, match="disk full"):
            ledger.commit(
                2,
                updates_df.withColumn(
                    "n_tokens", raise_error("disk full").cast("long")
                ),
            )
        assert ledger.commit(2, updates_df) and ledger.commit(
            "empty", insert_deltas(make_counts_df())
        )
        assert ledger.commit("day-1", delete_deltas(make_counts_df(book_row)))
        assert not ledger.commit("day/1", insert_deltas(make_counts_df(web_row)))
        assert not TokenLedger(spark, out_dir).commit("2", updates_df)

        expected = [
            ("v1", "web", "en", 1, 30, 10),
            ("v2", "web", "en", 1, 30, 8),
            ("v1", None, None, 1, 0, 0),
        ]
        assert_same_rows(ledger.totals(), expected)
        assert len(list(Path(out_dir, "snapshots").iterdir())) == 1

    def test_incremental_totals_match_full_recount(
        self, spark, tiny_dir, tmp_path, out_dir
    ):
        rows = load(tiny_dir, "documents")
        updated_rows = [{**row, "text": "rewritten", "lang": "xx"} for row in rows[:20]]
        second_batch = {
            "documents": pa.Table.from_pylist(updated_rows),
            "old": pa.Table.from_pylist(rows[:50]),
        }
        jobs.update_token_totals(spark, tiny_dir, out_dir)
        totals_df = jobs.update_token_totals(
            spark,
            write_tables(tmp_path, **second_batch),
            out_dir,
            "second",
            removed="old",
        )

        current_rows = updated_rows + rows[50:]
        expected = Counter()
        for row, ids in zip(
            current_rows,
            get_reference_token_ids(
                jobs.BYTE_VOCABULARY, [row["text"] for row in current_rows]
            ),
        ):
            source, lang = row["source"], row["lang"]
            groups = (
                (source, lang, "source and language"),
                (source, None, "source"),
                (None, lang, "language"),
            )
            expected.update(dict.fromkeys([*groups, (None, None, "all")], len(ids)))
        actual_df = totals_df.select("source", "lang", "level", "n_tokens")
        assert_same_rows(
            actual_df, [(*group, count) for group, count in expected.items()]
        )


def test_empty_input_produces_no_token_totals(spark, out_dir):
    ledger = TokenLedger(spark, out_dir)
    ledger.commit(
        "nothing",
        insert_deltas(
            count_tokens(make_documents_df(spark, []), Encoder(jobs.BYTE_VOCABULARY))
        ),
    )
    assert ledger.totals().count() == 0


def test_encoder_loads_tokenizer_lazily(monkeypatch):
    with monkeypatch.context() as patched:
        patched.setattr("pairloom.llm.tokens.Tokenizer", None)
        encoder = Encoder(jobs.WORD_VOCABULARY)
    assert (
        encoder.size
        == Tokenizer.from_file(
            f"{os.environ['TOKENIZER_DIR']}/{jobs.WORD_VOCABULARY}"
        ).get_vocab_size()
    )
