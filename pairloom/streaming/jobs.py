"""Streaming jobs. Each reads the files of one input table as they arrive and returns its stored result.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes only new files. No job sets a
watermark, so late-arriving translations are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairloom.models.vocabulary import Vocabulary, default_vocabulary
from pairloom.operators import corpus, generations, review
from pairloom.operators.corpus import MEDICAL_DOMAIN
from pairloom.operators.latest import CALL_KEY, CALL_ORDER
from pairloom.operators.resumable import ResumableRun
from pairloom.operators.translation import Translator
from pairloom.plans.evaluation import read_thesaurus
from pairloom.plans.translation import build_glossary_translator
from pairloom.sources.folders import list_dir, make_unique_path
from pairloom.sources.results import UpsertTable, NumberedParts, read_parts
from pairloom.sources.splits import filter_splits
from pairloom.streaming.arrivals import (
    ROCKSDB_STATE_STORE_CONF,
    TriggerConfig,
    default_settings,
    read_table_stream,
    run_stream,
)
from pairloom.streaming.scoreboard import IncrementalScoreAggregator


def stream_prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    domain: str = MEDICAL_DOMAIN,
) -> DataFrame:
    """Append normalized medical pairs from new corpus files to the stored train and validation splits."""
    out_dir = out_dir or make_unique_path(spark, "growing-corpus")
    domain_df = corpus.filter_domain(
        filter_splits(read_table_stream(spark, data_dir, "tech_corpus", pace)), domain
    )
    pairs_df = corpus.normalize_pairs(
        corpus.to_pairs(domain_df, "en", "ko", keep=["pair_id", "split"])
    )
    # The file sink's metadata log ensures that readers see each micro-batch exactly once.
    path = f"{out_dir}/processed"
    run_stream(
        pairs_df.writeStream.format("parquet")
        .partitionBy("split")
        .option("path", path),
        out_dir,
        pace,
    )
    return spark.read.schema(pairs_df.schema).parquet(path).select(*pairs_df.columns)


def stream_translate_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    translator: Translator | None = None,
) -> DataFrame:
    """Deduplicate and translate incoming notes. The deduplication state holds only note IDs and is kept on disk.

    Each micro-batch, regardless of size, is committed in chunks of one wave of tasks, so a restart resumes mid-batch.
    """
    out_dir = out_dir or make_unique_path(spark, "arriving-notes")
    translator, translations_dir = (
        translator or build_glossary_translator(spark, data_dir),
        f"{out_dir}/translations",
    )
    notes_df = (
        read_table_stream(spark, data_dir, "clinical_notes", pace)
        .drop("category")
        .dropDuplicates(["note_id"])
    )

    def translate_batch(batch_df: DataFrame, batch_id: int) -> None:
        passthrough_columns = ["patient_id", "charted_at"]
        ResumableRun(
            batch_df,
            translator,
            f"{translations_dir}/{batch_id:08d}",
            "note_id",
            keep=passthrough_columns,
            instalments=1,
        ).advance()

    with default_settings(spark, ROCKSDB_STATE_STORE_CONF):
        run_stream(notes_df.writeStream.foreachBatch(translate_batch), out_dir, pace)
    schema = notes_df.withColumnRenamed("text", "translated").schema
    batches = [
        NumberedParts(spark, f"{translations_dir}/{name}", schema)
        for name in list_dir(spark, translations_dir)
    ]
    return read_parts(
        spark,
        schema,
        [parts.path(number) for parts in batches for number in parts.numbers()],
    )


def stream_decode_generations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Decode incoming model generations and upsert the latest translation per note and system."""
    out_dir, vocabulary = (
        out_dir or make_unique_path(spark, "arriving-calls"),
        vocabulary or default_vocabulary(),
    )
    schema = "note_id bigint, system string, generation_id bigint, finished_at timestamp, translated string"
    table = UpsertTable(spark, f"{out_dir}/translations", schema, CALL_KEY, CALL_ORDER)
    writer = read_table_stream(
        spark, data_dir, "generations", pace
    ).writeStream.foreachBatch(
        lambda batch_df, _: table.merge(
            generations.get_latest_translations(batch_df, vocabulary)
        )
    )
    run_stream(writer, out_dir, pace)
    return table.read()


def stream_running_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish each system's BLEU and METEOR after every micro-batch. A rerun's output replaces the earlier row."""
    out_dir = out_dir or make_unique_path(spark, "running-scores")
    aggregator = IncrementalScoreAggregator(
        spark, out_dir, read_thesaurus(spark, data_dir)
    )
    outputs_df = read_table_stream(spark, data_dir, "system_outputs", pace).drop(
        "input"
    )
    run_stream(
        outputs_df.writeStream.foreachBatch(
            lambda batch_df, _: aggregator.add(batch_df)
        ),
        out_dir,
        pace,
    )
    return aggregator.scores()


def stream_daily_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily counts of empty translations, added commentary and number mismatches per system."""
    out_dir = out_dir or make_unique_path(spark, "daily-faults")
    counts_df = review.count_daily_errors(
        read_table_stream(spark, data_dir, "system_outputs", pace)
    )
    # The state is one row per system and day. Counts only increase, so the highest count identifies the latest row.
    table = UpsertTable(
        spark,
        f"{out_dir}/daily_counts",
        counts_df.schema,
        key=["system", "day"],
        order=["n_outputs"],
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    run_stream(writer, out_dir, pace)
    return table.read()
