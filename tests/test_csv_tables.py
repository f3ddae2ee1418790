"""Test splitting, reading, writing, scoring and translating a single large CSV file in parallel.

All files are synthetic, and many are intentionally malformed.
"""

import csv
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from pairloom.functions import csv_text
from pairloom.operators import scoring
from pairloom.operators.translation import Translator
from pairloom.plans import evaluation, intake, steps, translation
from pairloom.sources import csv_lines, deliveries, folders, joined_files
from pairloom.sources.csv_lines import CsvFiles
from pairloom.sources.csv_tables import CsvTable, MalformedCsvError, write_csv_file
from pairloom.sources.splits import read_csv_splits
from pairloom.streaming.arrivals import default_settings
from tests import awkward
from tests.fake_models import RecordingModel
from tests.support import assert_same_rows, load, collect_rows
from tests.test_sources import CSV_EDGE_CASES


def use_small_blocks(spark, max_partition_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    return default_settings(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        (content if isinstance(content, str) else awkward.to_csv_text(content)).encode()
    )
    return str(path)


def read_csv_records(path):
    csv.field_size_limit(1 << 30)
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file, strict=True))


class TestFileSplitting:

    @pytest.mark.parametrize("later", ["rib {},늑골\n", '"rib, {}","늑\n골"\r\n'])
    def test_unclosed_quote_does_not_affect_other_records(
        self, spark, tmp_path, out_dir, later
    ):
        malformed_csv = 'input,output\nlung,폐\n"never closed\n' + "".join(
            map(later.format, range(20_000))
        )
        save(tmp_path / "pair_files/train/a.csv", malformed_csv)
        save(tmp_path / "pair_files/test/a.csv", 'output,input\n"결\n절",nodule\n')

        with use_small_blocks(spark, 50_000):
            accepted_df = steps.scan_csv_splits(spark, str(tmp_path), out_dir)

        valid_rows = [
            ("train", n + 3, *next(csv.reader([later.format(n)])))
            for n in range(20_000)
        ]
        assert_same_rows(
            accepted_df.drop("file_id"),
            [("train", 1, "lung", "폐"), ("test", 1, "nodule", "결\n절"), *valid_rows],
        )
        rejected_df = spark.read.parquet(f"{out_dir}/records/status=rejected").select(
            "record_no", "rejected_text"
        )
        assert collect_rows(rejected_df) == [(2, '"never closed')]
        whole_file_df = spark.createDataFrame(
            [(0, "train", malformed_csv)], "file_id long, split string, content string"
        )
        assert (
            deliveries.parse_records(whole_file_df, ["input"])
            .where("reason IS NULL")
            .count()
            == 20_001
        )

    def test_same_named_files_have_distinct_ids_that_are_stable_when_moved(
        self, spark, tmp_path, out_dir
    ):
        for root in ("here", "some where/else"):
            save(tmp_path / root / "a/train/part.csv", "domain,en,ko\n의학,lung,폐\n")
            save(tmp_path / root / "b/train/part.csv", "ko,en,domain\n늑골,rib,의학\n")
        split_globs = {"train": "*/train/part.csv"}

        records_df = intake.ingest_large_corpus(
            spark, f"{tmp_path}/some where/else", out_dir, split_globs
        )

        assert_same_rows(
            records_df,
            [("train", 1, "kept", "lung", "폐"), ("train", 1, "kept", "rib", "늑골")],
        )
        file_ids_df = (
            CsvFiles(spark, f"{tmp_path}/here", split_globs).listing().select("file_id")
        )
        assert_same_rows(
            file_ids_df,
            spark.read.parquet(f"{out_dir}/files.parquet").select("file_id").distinct(),
        )


class TestTables:
    def test_single_file_round_trip_preserves_values_and_order(self, spark, tmp_path):
        rows = [
            (n, text, str(n), text)
            for n, text in enumerate(CSV_EDGE_CASES + awkward.random_texts(600), 1)
        ]
        input_df = spark.createDataFrame(
            rows[::-1], "n long, first string, `a.b` string, `line\nbreak` string"
        )
        path = save(tmp_path / "table.csv", "earlier,output\n" * 100_000)

        with use_small_blocks(spark, 20_000):
            write_csv_file(input_df, path, order="n")
            result_df = CsvTable(spark, path).read(keep_empty=True, position="n")

        assert read_csv_records(path) == [
            input_df.columns[1:],
            *([value or "" for value in row[1:]] for row in rows),
        ]
        assert [file.name for file in tmp_path.iterdir()] == ["table.csv"]
        assert (
            result_df.columns == [*input_df.columns[1:], "n"]
            and len(result_df.inputFiles()) > 3
        )
        assert_same_rows(result_df, [(*values, n) for n, *values in rows])

    def test_concatenates_part_files_on_unmounted_filesystem(self, spark, tmp_path):
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.joined.link./data", tmp_path.as_uri()
        )
        for n_rows in (300, 200):
            with use_small_blocks(spark, 1 << 20):
                write_csv_file(
                    spark.range(n_rows).selectExpr("id", "id AS n"),
                    "viewfs://joined/data/n.csv",
                    "id",
                )
            assert read_csv_records(tmp_path / "n.csv") == [
                ["n"],
                *([str(n)] for n in range(n_rows)),
            ]
            assert (
                CsvTable(spark, "viewfs://joined/data/n.csv").read().count() == n_rows
            )

    def test_uses_native_filesystem_concat_when_supported(
        self, spark, tmp_path, monkeypatch
    ):
        def fake_concat(target, sources):
            with open(target.toString(), "a") as file:
                file.writelines(
                    Path(source.toString()).read_text() for source in sources
                )

        part_sizes = {
            save(tmp_path / f"draft/{name}", f"{name}\n"): 2 for name in "abc"
        }
        remote_fs = Mock(
            getFileStatus=folders.locate(spark, str(tmp_path))[0].getFileStatus
        )
        monkeypatch.setattr(
            joined_files, "locate", lambda *args: (remote_fs, folders.locate(*args)[1])
        )
        monkeypatch.setattr(joined_files, "mounted_path", lambda *_: None)
        with pytest.raises(OSError, match="not as long as its parts"):
            joined_files.concat_files(spark, part_sizes, f"{tmp_path}/joined.csv")

        remote_fs.concat = fake_concat
        joined_files.concat_files(spark, part_sizes, f"{tmp_path}/joined.csv")

        assert (
            tmp_path / "joined.csv"
        ).read_text() == "a\nb\nc\n" and not remote_fs.open.called

    def test_write_preserves_existing_file_on_failure_and_never_overwrites_directory(
        self, spark, tmp_path
    ):
        path = save(tmp_path / "folder/table.csv", "earlier\n")
        df = spark.range(3)
        with pytest.raises(Exception, match="disk full"):
            write_csv_file(
                df.withColumn("text", raise_error("disk full").cast("string")),
                path,
                "id",
            )
        with pytest.raises(IsADirectoryError):
            write_csv_file(
                df.withColumn("text", lit("new")), f"{tmp_path}/folder", "id"
            )
        assert [file.name for file in tmp_path.rglob("*")] == ["folder", "table.csv"]
        assert read_csv_records(path) == [["earlier"]]

    def test_handles_missing_and_conflicting_column_names(self, spark, tmp_path):
        path = save(
            tmp_path / "a.csv",
            '\N{BYTE ORDER MARK}\r\n,Text,text,record_no,value\r\n0,a,"",NA,007',
        )
        df = CsvTable(spark, path).read()
        assert df.columns == ["_c0", "Text1", "text2", "record_no", "value"]
        assert collect_rows(df) == [("0", "a", None, "NA", "007")]
        with pytest.raises(MalformedCsvError, match="no header"):
            CsvTable(spark, save(tmp_path / "empty.csv", "")).read()

    def test_ragged_records_raise_or_are_quarantined(self, spark, tmp_path):
        table = CsvTable(
            spark,
            save(tmp_path / "a b.csv", 'translated,output\na,a\n"open\nb,b\nc,c,c\n'),
        )
        with pytest.raises(
            MalformedCsvError,
            match=r"Record 2 of .*b\.csv does not have the header's 2 fields \(2 in",
        ):
            table.read()

        scores_df = evaluation.evaluate_translations(
            spark, str(tmp_path), "a b", (), True, f"{tmp_path}/ragged"
        )

        assert scores_df.first().n_scored == 2
        quarantined_df = spark.read.parquet(f"{tmp_path}/ragged").drop("path")
        assert_same_rows(
            quarantined_df, [(2, '"open', "ragged"), (4, "c,c,c", "ragged")]
        )

    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path):
        save(tmp_path / "a.csv", "input,output\nlung,폐\n")
        save(tmp_path / "b.csv", "output,input\n늑골,rib\n")
        with pytest.raises(MalformedCsvError, match=r"header of .*\.csv differs"):
            read_csv_splits(spark, {"train": str(tmp_path)})


class TestJobs:
    def test_single_csv_is_scored_in_parallel_and_matches_parquet_scores(
        self, spark, sample_dir, tmp_path, monkeypatch
    ):
        outputs_df = spark.read.parquet(f"{sample_dir}/system_outputs.parquet")
        write_csv_file(
            outputs_df.withColumn("place", col("output_id")),
            f"{tmp_path}/system_outputs.csv",
            "place",
        )
        for name in ("word_stems", "word_synonyms"):
            (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
        expected = collect_rows(evaluation.evaluate_translations(spark, sample_dir))
        monkeypatch.setattr(
            scoring,
            "with_bleu_counts",
            bleu_spy := Mock(wraps=scoring.with_bleu_counts),
        )
        n_blocks = 2 * spark.sparkContext.defaultParallelism

        with use_small_blocks(
            spark, (tmp_path / "system_outputs.csv").stat().st_size // n_blocks
        ):
            assert_same_rows(
                evaluation.evaluate_translations(spark, str(tmp_path)), expected
            )
            rows_per_partition = dict(
                bleu_spy.call_args.args[0]
                .groupBy(spark_partition_id())
                .count()
                .collect()
            )

        assert max(rows_per_partition.values()) <= 4 * outputs_df.count() / n_blocks

    def test_translation_parses_csv_once_in_parallel_and_removes_staging_files(
        self, spark, tmp_path, out_dir, monkeypatch
    ):
        texts = [f'note {n},\n"second" line' for n in range(500)]
        path = save(tmp_path / "data/notes.csv", [["text"], *zip(texts)])
        original_store, part_counts = csv_lines.store, []

        def store_and_overwrite_source(df, folder):
            stored_df = original_store(df, folder)
            part_counts.append(len(stored_df.inputFiles()))
            Path(path).write_text("read again")
            return stored_df

        monkeypatch.setattr(csv_lines, "store", store_and_overwrite_source)
        staging_dir = folders.make_unique_path(spark, "any").rpartition("/")[0]
        initial_listing = folders.list_dir(spark, staging_dir)
        model = RecordingModel(tmp_path)

        with use_small_blocks(spark, 2000):
            result_df = translation.translate_table(
                spark, f"{tmp_path}/data", out_dir, Translator(model), "notes"
            )

        assert_same_rows(result_df, [(text, text.upper()) for text in texts])
        assert (
            part_counts[0] > 5
            and model.sources() == sorted(texts)
            and folders.list_dir(spark, staging_dir) == initial_listing
        )
