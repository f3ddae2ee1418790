"""Jobs that translate tables with a model, decode raw model calls, and maintain result tables.

Every job that calls a model takes a ``translator``. The default is the glossary stub, which needs no model weights.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, size, when

from pairloom.models.base import GenerationSettings, Model
from pairloom.models.glossary import GlossaryModel
from pairloom.models.vocabulary import Vocabulary, default_vocabulary
from pairloom.operators import generations, review, scoring, terminology
from pairloom.operators.latest import OUTPUT_KEY, OUTPUT_ORDER, join_latest_output
from pairloom.operators.layout import repartition_if_small
from pairloom.operators.resumable import MIN_CHECKPOINT_BATCHES, ResumableRun
from pairloom.operators.scoring import SCORED_COLUMNS
from pairloom.operators.translation import Translator
from pairloom.plans.evaluation import read_thesaurus
from pairloom.sources.csv_files import read_csv, write_csv
from pairloom.sources.csv_lines import UTF_8
from pairloom.sources.csv_tables import CsvTable, write_csv_file
from pairloom.sources.folders import make_unique_path, scratch_folder, store
from pairloom.sources.results import UpsertTable
from pairloom.sources.tables import (
    read_table,
    open_single_csv,
    resolve_table_path,
    cast_columns,
)

TUNED = "tuned"
# The stub handles thousands of prompts per second, whereas a language model takes seconds per prompt.
STUB_ROWS_PER_TASK = 100_000


def build_glossary_translator(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> Translator:
    """Build the stub translator from the glossary in ``data_dir``."""
    glossary = read_table(spark, data_dir, "glossary")
    vocabulary = vocabulary or default_vocabulary()
    return Translator(
        GlossaryModel(), vocabulary, rows_per_task=STUB_ROWS_PER_TASK, glossary=glossary
    )


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clinical notes. Redelivered notes appear as duplicate rows."""
    return read_table(spark, data_dir, "clinical_notes", required=["note_id", "text"])


def materialize_as_csv(table: DataFrame, path: str) -> DataFrame:
    """Write an expensive DataFrame to CSV and read it back, preserving column types and empty strings."""
    write_csv(table, path)
    return cast_columns(
        read_csv(table.sparkSession, path, keep_empty=True), dict(table.dtypes)
    )


def translate_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
    table: str = "clinical_notes",
    text: str = "text",
    quarantine: str | None = None,
    encoding: str = UTF_8,
    one_file: bool = False,
) -> DataFrame:
    """Translate the text column of a Parquet or CSV table, and save all its columns plus ``translated`` as CSV.

    CSV input is parsed once, in parallel, before the first model call. A record that has the wrong field count or is
    invalid in ``encoding`` raises an error, unless ``quarantine`` specifies a directory for malformed records.

    ``out_dir/translated.csv`` is a directory of unordered UTF-8 part files. With ``one_file``, a single input CSV file
    produces a single output file that preserves the record order and the original values.
    """
    output_path = (
        f"{out_dir or make_unique_path(spark, 'translated-table')}/translated.csv"
    )
    if one_file:
        file = open_single_csv(
            spark, resolve_table_path(spark, data_dir, table), [text], encoding
        )
        _translate_in_order(
            file,
            output_path,
            translator or build_glossary_translator(spark, data_dir),
            text,
            quarantine,
        )
        return CsvTable(spark, output_path).read()
    with scratch_folder(spark, "table-to-translate") as temp_dir:
        source_df = read_table(
            spark, data_dir, table, [text], temp_dir, quarantine, encoding
        )
        return materialize_as_csv(
            (translator or build_glossary_translator(spark, data_dir)).translate(
                source_df, text
            ),
            output_path,
        )


def translate_and_score_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
    path: str | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Translate a test CSV of any size into a single result file, preserving record order, and score that file.

    ``path`` defaults to ``data_dir/test.csv``. The file must have the source in ``text`` and the reference in
    ``output``; no id is required, and all other columns are preserved. ``out_dir/results.csv`` adds ``translated``
    as its last column, and ``out_dir/report.parquet`` contains METEOR and all BLEU components.

    Returns the records as read back (empty fields become null), with their ``record_no`` and the file-level
    ``file_bleu`` and ``file_meteor``. Input columns with any of these three names are saved but not returned.
    """
    path = path or f"{data_dir}/test.csv"
    out_dir = out_dir or make_unique_path(spark, "scored-file")
    test_file = open_single_csv(spark, path, ["text", "output"], encoding)
    translator = translator or build_glossary_translator(spark, data_dir)
    thesaurus = read_thesaurus(spark, data_dir)
    position_col = f"position_{uuid.uuid4().hex}"
    results_path = f"{out_dir}/results.csv"
    _translate_in_order(test_file, results_path, translator)

    results = CsvTable(spark, results_path).read(position=position_col)
    report = store(
        scoring.build_full_report(results.select(*SCORED_COLUMNS), thesaurus),
        f"{out_dir}/report.parquet",
    ).first()
    scores = {
        f"file_{metric}": lit(report[metric]).cast("double")
        for metric in ("bleu", "meteor")
    }
    output_df = results.drop("record_no", *scores).select(
        col(position_col).alias("record_no"), "*"
    )
    return output_df.drop(position_col).withColumns(scores)


def translate_table_sampled(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    vocabulary: Vocabulary,
    out_dir: str | None = None,
    settings: GenerationSettings = GenerationSettings(),
    seed: int = 42,
) -> DataFrame:
    """Translate each note with the given language model. Sampling is deterministic for a given seed and note."""
    notes = read_notes(spark, data_dir).select("note_id", "text").distinct()
    translated = Translator(model, vocabulary, settings=settings, seed=seed).translate(
        notes, key="note_id"
    )
    return store(
        translated,
        f"{out_dir or make_unique_path(spark, 'sampled-translations')}/translations.parquet",
    )


def translate_long_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
) -> DataFrame:
    """Translate each note one sentence per prompt, so that the limit on new tokens does not truncate long notes."""
    notes = read_notes(spark, data_dir).select("note_id", "text").distinct()
    path = f"{out_dir or make_unique_path(spark, 'long-notes')}/sentences.parquet"
    return (
        translator or build_glossary_translator(spark, data_dir)
    ).translate_by_sentence(notes, "note_id", path)


def resume_translation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
    instalments: int = MIN_CHECKPOINT_BATCHES,
    stop_after: int = 1,
) -> DataFrame:
    """Translate the notes in two runs: the first stops after ``stop_after`` batches, and the second finishes the rest.

    Runs share state only through the checkpoints in ``out_dir``. Rerunning the job after a crash therefore resumes
    in the same way, and checkpointed notes are never sent to the model again.
    """
    translator = translator or build_glossary_translator(spark, data_dir)
    checkpoint_dir = (
        f"{out_dir or make_unique_path(spark, 'resumable-translation')}/translations"
    )
    run = ResumableRun(
        read_notes(spark, data_dir),
        translator,
        checkpoint_dir,
        key="note_id",
        instalments=instalments,
    )
    if not run.advance(max_instalments=stop_after):
        run.advance()
    return run.saved()


def attach_translations(
    spark: SparkSession, data_dir: str, system: str = TUNED
) -> DataFrame:
    """Join a system's latest translation to each test pair on ``pair_id``."""
    pairs = read_table(spark, data_dir, "test_corpus")
    outputs = read_table(spark, data_dir, "system_outputs")
    return join_latest_output(pairs, outputs, system)


def backfill_translations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
    system: str = TUNED,
) -> DataFrame:
    """Backfill a system's missing or empty translations with the model, and save them alongside the existing ones."""
    has_translation = col("translated") != ""
    pairs = attach_translations(spark, data_dir, system).select(
        "pair_id",
        when(has_translation, "stored").otherwise("new").alias("origin"),
        when(has_translation, col("translated")).alias("stored"),
        # Rows with null text are not sent to the model.
        when(has_translation, None).otherwise(col("eng")).alias("text"),
    )
    translated = (translator or build_glossary_translator(spark, data_dir)).translate(
        pairs, key="pair_id"
    )
    backfilled = translated.select(
        "pair_id", "origin", coalesce("stored", "translated").alias("translated")
    )
    return store(
        backfilled,
        f"{out_dir or make_unique_path(spark, 'backfill')}/completed.parquet",
    )


def upsert_translations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Upsert the system outputs into a stored table of the latest translation per pair and system.

    Outputs are merged in ``deliveries`` batches by ``output_id`` range, oldest first. The table remains readable
    between batches.
    """
    columns = [*OUTPUT_KEY, "output_id", "translated", "finished_at"]
    outputs = read_table(spark, data_dir, "system_outputs", required=columns).select(
        *columns
    )
    table_dir = (
        f"{out_dir or make_unique_path(spark, 'newest-translations')}/translations"
    )
    table = UpsertTable(spark, table_dir, outputs.schema, OUTPUT_KEY, OUTPUT_ORDER)
    min_id, max_id = outputs.agg(F.min("output_id"), F.max("output_id")).first()
    if min_id is not None:
        bounds = sorted(
            {
                min_id + (max_id + 1 - min_id) * i // deliveries
                for i in range(deliveries + 1)
            }
        )
        for start, end in pairwise(bounds):
            table.merge(
                outputs.where(col("output_id").between(start, end - 1)), is_stored=True
            )
    return table.read()


def decode_generations(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return the generated token ids, decoded text and stop reason for each raw model call."""
    vocabulary = vocabulary or default_vocabulary()
    answers = generations.with_answers(
        read_table(spark, data_dir, "generations"), vocabulary
    )
    deduplicated = answers.select("generation_id", "new_ids", "stop_reason").distinct()
    return deduplicated.withColumn(
        "translated", generations.decode_answer("new_ids", vocabulary)
    )


def assemble_translated_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: Vocabulary | None = None,
    system: str = TUNED,
) -> DataFrame:
    """Join each note to the decoded output of a system's latest successful call for it, and save the result as CSV."""
    translated_notes = _get_translated_notes(spark, data_dir, vocabulary, system).drop(
        "stop_reason"
    )
    return materialize_as_csv(
        translated_notes,
        f"{out_dir or make_unique_path(spark, 'translated-notes')}/translated_notes.csv",
    )


def release_translated_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: Vocabulary | None = None,
    system: str = TUNED,
) -> DataFrame:
    """Validate each note's latest translation, release the notes that pass and hold the rest.

    A note is held if its translation is missing, is truncated, has no Korean, adds commentary, changes a quantity or
    contains a hallucinated term. ``released.csv`` contains the released notes with their translations.
    ``held.csv`` contains the held notes with their failure reasons, and can be passed to ``translate_table``.
    """
    out_dir = out_dir or make_unique_path(spark, "released-notes")
    glossary = read_table(spark, data_dir, "glossary")
    stems = read_table(spark, data_dir, "word_stems")
    with scratch_folder(spark, "answered-notes") as temp_dir:
        notes = store(
            _get_translated_notes(spark, data_dir, vocabulary, system), temp_dir
        )
        notes = repartition_if_small(notes.withColumnRenamed("text", "input"))
        hallucinations = terminology.find_hallucinated_terms(
            notes, glossary, stems, key="note_id"
        )
        checked = review.with_release_blockers(
            notes.join(hallucinations, "note_id")
        ).withColumnRenamed("input", "text")
        status = when(size("reasons") == 0, "released").otherwise("held")
        checked = store(
            checked.withColumn("status", status), f"{out_dir}/checks.parquet"
        )

    last_column_by_status = {
        "released": col("translated"),
        "held": array_join("reasons", " ").alias("reasons"),
    }
    for status_name, last_column in last_column_by_status.items():
        output_df = checked.where(col("status") == status_name).select(
            "note_id", "category", "text", last_column
        )
        write_csv(output_df, f"{out_dir}/{status_name}.csv")
    return checked.select("note_id", "generation_id", "translated", "status", "reasons")


def generation_report(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Summarize each system's model calls: stop reasons, token usage and latency."""
    return generations.aggregate_calls(
        read_table(spark, data_dir, "generations"), vocabulary or default_vocabulary()
    )


def approx_generation_latency(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of per-record translation latency, by system and day."""
    return generations.compute_latency_percentiles(
        read_table(spark, data_dir, "generations"), percents
    )


def _get_translated_notes(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None, system: str
) -> DataFrame:
    calls = read_table(spark, data_dir, "generations").where(col("system") == system)
    translations = generations.get_latest_translations(
        calls, vocabulary or default_vocabulary(), key=["note_id"]
    )
    notes = (
        read_notes(spark, data_dir)
        .select("note_id", "category", "text")
        .dropDuplicates(["note_id"])
    )
    return notes.join(translations.drop("finished_at"), "note_id", "left")


def _translate_in_order(
    file: CsvTable,
    path: str,
    translator: Translator,
    text: str = "text",
    quarantine: str | None = None,
) -> None:
    """Translate a CSV file, preserving record order. Translations are materialized because sorting reads them twice."""
    position_col = f"position_{uuid.uuid4().hex}"
    with scratch_folder(file.spark, "file-to-translate") as temp_dir:
        records = file.read(
            f"{temp_dir}/records", position=position_col, quarantine=quarantine
        )
        records = records if text == "translated" else records.drop("translated")
        write_csv_file(
            store(translator.translate(records, text), f"{temp_dir}/translated"),
            path,
            order=position_col,
        )
