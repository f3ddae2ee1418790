"""Tests for CSV I/O, dataset splits, raw file ingestion, upsert tables and the shared directory."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from pairloom.plans import intake
from pairloom.sources import deliveries, folders
from pairloom.sources.csv_files import read_csv, write_csv
from pairloom.sources.results import UpsertTable
from pairloom.sources.splits import read_csv_splits, write_splits
from pairloom.sources.tables import MissingColumnError, read_table
from tests import awkward
from tests.support import assert_same_rows, read_csv_rows, load, collect_rows

CSV_EDGE_CASES = [
    *"\0\\,'#\x1a",
    "a\0b",
    '\\"',
    '"\\',
    '","',
    '"\n"',
    "\r\n",
    "a\r",
    "\r\r",
    '" ',
    "x" * 100_000,
]


def test_csv_round_trip_preserves_text(spark, out_dir):
    rows = [
        (text, str(i), text)
        for i, text in enumerate(CSV_EDGE_CASES + awkward.random_texts(300))
    ]
    write_csv(
        spark.createDataFrame(rows, "first string, n string, last string"), out_dir
    )

    assert_same_rows(read_csv(spark, out_dir, keep_empty=True), rows)
    assert_same_rows(
        read_csv(spark, out_dir),
        [tuple(value or None for value in row) for row in rows],
    )
    stdlib_rows = [tuple(record.values()) for record in read_csv_rows(out_dir)]
    assert_same_rows(stdlib_rows, [tuple(value or "" for value in row) for row in rows])


def test_single_column_csv_preserves_empty_rows(spark, out_dir):
    write_csv(
        spark.createDataFrame([("a",), (None,), ("",), (" ",)], "text string"), out_dir
    )
    for multi_line in (True, False):
        assert_same_rows(
            read_csv(spark, out_dir, multi_line), [("a",), (None,), (None,), (" ",)]
        )


def test_each_csv_split_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        "\N{BYTE ORDER MARK}input,output\r\nlung,폐\r\n".encode()
    )
    (tmp_path / "test.csv").write_bytes("output,input\n늑골,rib".encode())
    paths = {name: str(tmp_path / f"{name}.csv") for name in ("train", "test")}

    assert_same_rows(
        read_csv_splits(spark, paths),
        [("lung", "폐", "train"), ("rib", "늑골", "test")],
    )
    with pytest.raises(MissingColumnError, match="lacks text"):
        read_csv_splits(spark, paths, required=["text"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_rerun_overwrites_all_splits(spark, out_dir, file_format):
    df = spark.createDataFrame(
        [("train", "a", "b"), ("007", "", None), ("", None, None)],
        "split string, input string, output string",
    )
    assert_same_rows(write_splits(df, out_dir, file_format).read(), df)
    assert collect_rows(
        write_splits(df.where("split = 'train'"), out_dir, file_format).read()
    ) == [("train", "a", "b")]
    assert collect_rows(write_splits(df.limit(0), out_dir, file_format).read()) == []


def test_replace_split_rejects_path_traversal(spark, out_dir):
    df = spark.createDataFrame([("train", "a")], "split string, input string")
    with pytest.raises(ValueError, match="plain split name"):
        write_splits(df, out_dir).replace_split("x/../..", df)


def test_unbalanced_quote_does_not_consume_later_records(spark):
    # Synthetic CSV, deliberately malformed.
    content = 'input,output\na 5" nodule,결절\nrib,늑골\n"never closed,x'
    files_df = spark.createDataFrame(
        [(1, "train", content)], "file_id long, split string, content string"
    )
    parsed_df = deliveries.parse_records(files_df, ["input"])
    assert [row.input for row in parsed_df.collect()] == [
        'a 5" nodule',
        "rib",
        '"never closed',
    ]


def test_ingests_raw_files_from_split_directories(spark, tmp_path):
    for split, content in {
        "train": "input,output\nlung,폐\n",
        "test": "output,input\n늑골,rib\nragged\n",
    }.items():
        (tmp_path / "pair_files" / split).mkdir(parents=True)
        (tmp_path / "pair_files" / split / "part.csv").write_bytes(content.encode())
    files_df = deliveries.read_raw_input(spark, str(tmp_path), "pair_files")

    accepted_df = deliveries.ingest(
        files_df, ["input", "output"], str(tmp_path / "records")
    )

    assert_same_rows(
        accepted_df.drop("file_id"),
        [("train", 1, "lung", "폐"), ("test", 1, "rib", "늑골")],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "records/status=rejected"))
    assert collect_rows(rejected_df.select("record_no", "reason", "rejected_text")) == [
        (2, "ragged", "ragged")
    ]


def test_ingests_corpus_with_one_file_per_split(spark, tmp_path, out_dir, caplog):
    (tmp_path / "train.csv").write_text(
        'ko,en,domain\n폐,"lung,\nNA",의학\n축,shaft,기계\n늑골,rib\n"",x,기초의학',
        "utf-8",
    )
    (tmp_path / "validation.csv").write_text("en,ko\nlung,폐\n", "utf-8")

    records_df = intake.ingest_large_corpus(spark, str(tmp_path), out_dir)

    accepted_rows = [
        ("train", 1, "kept", "lung,\nNA", "폐"),
        ("train", 4, "kept", "x", None),
    ]
    assert_same_rows(records_df, [*accepted_rows, ("train", 3, "ragged", None, None)])
    assert (
        "rejected 1 files and 1 ragged records" in caplog.text
        and len(read_csv_rows(f"{out_dir}/selected")) == 2
    )


class TestLatestTable:
    SCHEMA = "key int, time int, value string"
    DELIVERIES = [
        [(key, 5, "first" * key) for key in range(200)],
        [(1, 4, "too old"), (2, 6, None), (500, 1, "new")],
        [(2, 3, "too old"), (3, 7, "newer"), (3, 8, "newest")],
    ]

    def table(self, spark, path):
        return UpsertTable(spark, path, self.SCHEMA, key=["key"], order=["time"])

    def expected(self):
        return list(
            {
                row[0]: row
                for row in sorted(sum(self.DELIVERIES, []), key=lambda row: row[1])
            }.values()
        )

    @pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0, 2)])
    def test_merge_is_idempotent_and_order_independent(self, spark, out_dir, order):
        assert collect_rows(self.table(spark, out_dir).read()) == []
        for index in order:
            self.table(spark, out_dir).merge(
                spark.createDataFrame(self.DELIVERIES[index], self.SCHEMA)
            )
        assert_same_rows(self.table(spark, out_dir).read(), self.expected())

    def test_small_merge_touches_only_affected_buckets_and_expires_superseded_files(
        self, spark, out_dir
    ):
        def make_batch(keys_df, time):
            return keys_df.selectExpr(
                "int(id) AS key", f"{time} AS time", "'v' AS value"
            )

        def list_data_files():
            return set(Path(out_dir).rglob("part-*.parquet"))

        table = UpsertTable(
            spark, out_dir, self.SCHEMA, ["key"], ["time"], ids_per_bucket=5000
        )
        table.merge(make_batch(spark.range(100_000), 1))
        initial_files = list_data_files()
        update_keys_df = spark.range(5000, 5010)
        assert len(initial_files) >= 15
        # Temporarily corrupt all other buckets so that reading any of them would fail.
        backups = {
            file: file.read_bytes()
            for file in initial_files
            if file.parent.name != "bucket=1"
        }
        for file in backups:
            file.write_bytes(b"not Parquet")
        assert table.read(keys=make_batch(update_keys_df, 2)).count() == 10
        table.merge(make_batch(update_keys_df, 2))
        for file, content in backups.items():
            file.write_bytes(content)

        assert (
            len(list_data_files() - initial_files) == 1
            and initial_files <= list_data_files()
        )
        table.merge(make_batch(update_keys_df, 3))
        assert (
            len(initial_files - list_data_files()) == 1 and table.unused_parts() == []
        )

        self.table(spark, out_dir).merge(make_batch(update_keys_df, 4))
        assert len(table.unused_parts()) == 1
        assert_same_rows(table.read().groupBy("time").count(), [(1, 99_990), (4, 10)])

    def test_failed_merge_leaves_table_unchanged(self, spark, out_dir):
        table = self.table(spark, out_dir)
        first_batch, *later_batches = (
            spark.createDataFrame(rows, self.SCHEMA) for rows in self.DELIVERIES
        )
        table.merge(first_batch)
        with pytest.raises(Exception, match="disk full"):
            table.merge(
                later_batches[0].withColumn(
                    "value", raise_error("disk full").cast("string")
                )
            )
        # Simulate a merge that crashed just before Spark wrote the _SUCCESS marker.
        writer = first_batch.selectExpr(
            "key", "99 AS time", "value", "0 AS bucket"
        ).write.partitionBy("bucket")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(f"{out_dir}/version=2")

        assert_same_rows(table.read(), self.DELIVERIES[0])
        for batch in later_batches:
            table.merge(batch)
        assert_same_rows(table.read(), self.expected())

    def test_merge_handles_sparse_keys_null_keys_and_empty_batches(
        self, spark, out_dir
    ):
        rows = [(key, 1, "v") for key in (None, -(1 << 31), -1, 0, (1 << 31) - 1)]
        table = self.table(spark, out_dir)
        for batch in ([], rows, [], rows, rows, rows):
            table.merge(
                spark.createDataFrame(batch, self.SCHEMA).coalesce(1), is_stored=True
            )
        assert (
            table.version() == 6
            and table.unused_parts() == []
            and not Path(out_dir, "version=2").exists()
        )
        assert_same_rows(table.read(), rows)

    def test_rejects_directory_with_unrelated_contents(self, spark, tmp_path):
        (tmp_path / "parts").mkdir()
        with pytest.raises(ValueError, match="other than a table of versions"):
            self.table(spark, str(tmp_path)).read()


def fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_directory():
    configured_session = fake_session(
        "yarn", {folders.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert folders.make_unique_path(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(ValueError, match=folders.CHECKPOINT_DIR_KEY):
        folders.make_unique_path(fake_session("yarn", {}), "job")


def test_scratch_folders_are_removed_after_use(spark):
    with folders.scratch_folder(spark, "trial") as scratch_dir:
        assert folders.store(spark.range(3), scratch_dir).count() == 3
    assert not folders.exists(spark, scratch_dir)
    assert folders.exists(spark, scratch_dir.rpartition("/")[0])
