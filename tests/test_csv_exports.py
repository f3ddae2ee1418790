"""Test third-party CSV exports with legacy encodings, compression and loosely formatted values.

All files are synthetic, and many are intentionally corrupted.
"""

import bz2
import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import input_file_name, unix_seconds

from pairloom.functions import csv_text
from pairloom.operators.translation import Translator
from pairloom.plans import intake, steps, translation
from pairloom.sources.csv_tables import CsvTable, MalformedCsvError
from pairloom.sources.tables import read_table
from tests import awkward
from tests.fake_models import RecordingModel
from tests.support import assert_same_rows, evaluate_column_function, collect_rows
from tests.test_csv_tables import read_csv_records, use_small_blocks


def save_bytes(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


class TestEncodings:

    def test_quarantines_only_undecodable_record_in_legacy_encoding(
        self, spark, tmp_path, out_dir
    ):
        path = save_bytes(
            tmp_path / "a.csv",
            "소견\r\n폐\r\n".encode("cp949") + b"cut \xc6\r\nrib\r\n",
        )

        df = CsvTable(spark, path, "cp949").read(position="n", quarantine=out_dir)

        assert df.columns == ["소견", "n"]
        assert_same_rows(df, [("폐", 1), ("rib", 3)])
        [(record_no, text, reason)] = collect_rows(
            spark.read.parquet(out_dir).drop("path")
        )
        assert (record_no, text.rstrip("\N{REPLACEMENT CHARACTER}"), reason) == (
            2,
            "cut ",
            "undecodable",
        )

    @pytest.mark.parametrize(
        ("content", "encoding", "message"),
        [
            ("소견\n".encode("cp949"), "utf-8", "header of .* is not valid utf-8"),
            (b'text,"note\na,b\n', "utf-8", "header of .* cannot be read"),
            ("text\n".encode("utf-16"), "utf-16", "cannot be split"),
        ],
    )
    def test_unreadable_header_fails_fast(
        self, spark, tmp_path, content, encoding, message
    ):
        with pytest.raises(ValueError, match=message):
            CsvTable(spark, save_bytes(tmp_path / "a.csv", content), encoding).read()

    def test_encoding_mismatch_is_reported_instead_of_ingested(self, spark, tmp_path):
        save_bytes(
            tmp_path / "corpus_files/train/a.csv",
            "domain,en,ko\n의학,lung,폐\nICT,a,b\n".encode("cp949"),
        )
        data_dir = str(tmp_path)
        files = {"train": "corpus_files/train"}

        assert (
            intake.validate_corpus_files(spark, data_dir).first().status
            == "undecodable"
        )
        rejected_df = intake.ingest_large_corpus(spark, data_dir, files=files)
        assert collect_rows(rejected_df) == [("train", 1, "undecodable", None, None)]
        ingested_df = intake.ingest_large_corpus(
            spark, data_dir, files=files, encoding="cp949"
        )
        assert collect_rows(ingested_df) == [("train", 1, "kept", "lung", "폐")]

    def test_each_legacy_encoded_split_uses_its_own_header(self, spark, tmp_path):
        save_bytes(
            tmp_path / "pair_files/train/a.csv",
            "input,output\nlung,폐\n".encode("cp949"),
        )
        save_bytes(
            tmp_path / "pair_files/test/a.csv.gz",
            gzip.compress('output,input\n"늑\n골",rib'.encode("cp949")),
        )
        pairs_df = steps.scan_csv_splits(spark, str(tmp_path), encoding="cp949").drop(
            "file_id"
        )
        assert_same_rows(
            pairs_df, [("train", 1, "lung", "폐"), ("test", 1, "rib", "늑\n골")]
        )


class TestCompression:
    @pytest.mark.parametrize(
        ("suffix", "compress"), [("gz", gzip.compress), ("bz2", bz2.compress)]
    )
    def test_compressed_csv_preserves_records_and_order(
        self, spark, tmp_path, suffix, compress
    ):
        rng = random.Random(0)
        texts = [f'{rng.randbytes(40).hex()}\n"폐",' for _ in range(5000)]
        compressed = compress(awkward.to_csv_text([["text"], *zip(texts)]).encode(), 1)
        path = save_bytes(tmp_path / f"notes.csv.{suffix}", compressed)

        with use_small_blocks(spark, len(compressed) // 5):
            df = CsvTable(spark, path).read(position="n")

        assert_same_rows(df, [(text, n) for n, text in enumerate(texts, 1)])
        assert suffix == "gz" or df.select(input_file_name()).distinct().count() > 2

    def test_reads_mixed_compressed_and_uncompressed_files(self, spark, tmp_path):
        for name, compress in {
            "a.csv": bytes,
            "b.csv.gz": gzip.compress,
            "c.csv.bz2": bz2.compress,
            "d.md": bytes,
        }.items():
            save_bytes(
                tmp_path / "pair_files/train" / name,
                compress(f"output,input\n폐,{name}\n".encode()),
            )
        pairs_df = steps.scan_csv_splits(spark, str(tmp_path)).select("input", "output")
        assert_same_rows(
            pairs_df, [("a.csv", "폐"), ("b.csv.gz", "폐"), ("c.csv.bz2", "폐")]
        )


class TestTypes:
    @pytest.mark.parametrize(
        ("kind", "values"),
        [
            (
                "bigint",
                {
                    "12": 12,
                    "120.0": 120,
                    "-7.00": -7,
                    "007": 7,
                    "12.5": None,
                    "9" * 20: None,
                    "": None,
                },
            ),
            (
                "array<bigint>",
                {"[1, 2]": [1, 2], "[]": [], "[1, 2": None, '["a"]': None},
            ),
        ],
    )
    def test_parses_integers_and_arrays(self, spark, kind, values):
        assert evaluate_column_function(
            spark, lambda text: csv_text.parse_typed_value(text, kind), list(values)
        ) == list(values.values())

    def test_timestamp_without_time_zone_is_parsed_as_utc(self, spark):
        texts = [
            "2025-03-01",
            "2025-03-01 00:00",
            "2025-03-01T00:00:00.000000Z",
            "2025-03-01 09:00:00+09:00",
        ]
        actual = evaluate_column_function(
            spark,
            lambda text: unix_seconds(csv_text.parse_typed_value(text, "timestamp")),
            [*texts, "soon"],
        )
        assert actual == [datetime(2025, 3, 1, tzinfo=UTC).timestamp()] * len(texts) + [
            None
        ]

    def test_empty_numbers_are_null_and_type_mismatches_raise_or_are_quarantined(
        self, spark, tmp_path, out_dir
    ):
        content = (
            b'"note_id","patient_id","text"\n"1","",""\n2,12.0,007\n3,unknown,lung\n'
        )
        save_bytes(tmp_path / "clinical_notes.csv.gz", gzip.compress(content))

        with pytest.raises(
            MalformedCsvError, match="Record 3 of .* has no bigint in patient_id"
        ):
            read_table(spark, str(tmp_path), "clinical_notes")
        notes_df = read_table(
            spark, str(tmp_path), "clinical_notes", quarantine=out_dir
        )

        assert_same_rows(notes_df, [(1, None, ""), (2, 12, "007")])
        assert collect_rows(spark.read.parquet(out_dir).drop("path")) == [
            (3, "3,unknown,lung", "mistyped patient_id")
        ]


class TestSingleFileTranslation:
    def test_writes_single_file_in_input_order(self, spark, tmp_path, out_dir):
        records = [[f"{n:04d}", f'폐 {n * 37 % 50},\n"rib"'] for n in range(300, 0, -1)]
        save_bytes(
            tmp_path / "data/notes.csv",
            awkward.to_csv_text([["bed", "note"], *records]).encode("cp949"),
        )
        args = (
            f"{tmp_path}/data",
            out_dir,
            Translator(RecordingModel(tmp_path)),
            "notes",
            "note",
        )

        with use_small_blocks(spark, 2000):
            result_df = translation.translate_table(
                spark, *args, encoding="cp949", one_file=True
            )

        expected = [[bed, note, note.upper()] for bed, note in records]
        assert read_csv_records(f"{out_dir}/translated.csv") == [
            ["bed", "note", "translated"],
            *expected,
        ]
        assert_same_rows(result_df, expected)

    def test_rejects_parquet_input(self, spark, tiny_dir):
        with pytest.raises(FileNotFoundError, match="not a single CSV file"):
            translation.translate_table(spark, tiny_dir, one_file=True)
