"""Tests for translating tables, decoding generations and resuming runs. All clinical notes here are synthetic."""

import random
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from pairloom import shipping
from pairloom.operators.resumable import ResumableRun
from pairloom.operators.translation import Translator
from pairloom.plans import intake, steps, translation
from pairloom.sources.tables import MissingColumnError
from tests.fake_models import (
    OutputDroppingModel,
    LoadCountingModel,
    OvergeneratingModel,
    RecordingModel,
    SeedEchoModel,
)
from tests.support import assert_same_rows, load, collect_rows, write_tables


def load_notes_by_id(data_dir):
    return {row["note_id"]: row for row in load(data_dir, "clinical_notes")}


def test_exported_notes_can_be_translated(spark, tiny_dir, out_dir):
    intake.export_notes_csv(spark, tiny_dir, out_dir)
    from_csv_df = translation.translate_table(
        spark,
        out_dir,
        translator=translation.build_glossary_translator(spark, tiny_dir),
    )
    assert_same_rows(from_csv_df, translation.translate_table(spark, tiny_dir))


def test_missing_text_column_fails_before_writing_output(spark, tiny_dir, out_dir):
    with pytest.raises(MissingColumnError, match="lacks text"):
        translation.translate_table(spark, tiny_dir, out_dir, table="test_corpus")
    assert not Path(out_dir).exists()


def test_model_must_return_one_output_per_prompt(spark, tiny_dir):
    with pytest.raises(Exception, match="answers to"):
        translation.translate_table(
            spark, tiny_dir, translator=Translator(OutputDroppingModel())
        )


def test_seeds_do_not_depend_on_batches_or_tasks(spark, tmp_path):
    df = spark.createDataFrame(
        [(i, f"note {i}") for i in range(20)], "note_id long, text string"
    )

    def collect_seeds(name, **options):
        (tmp_path / name).mkdir()
        model = RecordingModel(tmp_path / name)
        Translator(model, **options).translate(df, key="note_id").where(
            "translated != ''"
        ).collect()
        assert len(model.sources()) == 20
        assert max(len(call["sources"]) for call in model.calls()) <= options.get(
            "batch_size", 64
        )
        return {
            source: seed
            for call in model.calls()
            for source, seed in zip(call["sources"], call["seeds"])
        }

    baseline = collect_seeds("usual")
    assert len(set(baseline.values())) == 20
    assert collect_seeds("small", batch_size=3, tasks=2) == baseline
    assert collect_seeds("reseeded", seed=1) != baseline


def test_duplicate_rows_share_one_model_call(spark, tmp_path):
    model = RecordingModel(tmp_path)
    df = spark.createDataFrame(
        [("lung",), ("rib",), ("lung",), (None,)] * 50, "text string"
    )
    translated_df = Translator(model, tasks=1).translate(df)
    assert_same_rows(
        translated_df,
        [("lung", "LUNG"), ("rib", "RIB"), ("lung", "LUNG"), (None, None)] * 50,
    )
    assert model.sources() == ["lung", "rib"]


def test_model_is_loaded_once_per_worker(spark):
    df = spark.range(200).selectExpr("string(id) AS text")
    model_loads = {
        row.translated
        for row in Translator(LoadCountingModel(), tasks=50).translate(df).collect()
    }
    assert len(model_loads) == len({output.split()[0] for output in model_loads})


def test_outputs_are_truncated_when_model_overgenerates(spark):
    df = spark.createDataFrame([("short",), ("long",), (None,)], "text string")
    assert_same_rows(
        Translator(OvergeneratingModel()).translate(df),
        [("short", "."), ("long", "." * 1024), (None, None)],
    )


def test_worker_failures_do_not_change_outputs(spark, tiny_dir):
    def translate_notes(should_crash):
        return translation.translate_table(
            spark, tiny_dir, translator=Translator(SeedEchoModel(should_crash), tasks=2)
        )

    assert_same_rows(
        translate_notes(should_crash=True), translate_notes(should_crash=False)
    )


def test_rejects_model_with_weights_too_large_to_broadcast(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(shipping, "MAX_BROADCAST_BYTES", 1 << 22)
    model = LoadCountingModel()
    model.weights = bytes(1 << 23)
    with pytest.raises(ValueError, match="too large to broadcast"):
        translation.translate_table(spark, tiny_dir, translator=Translator(model))


@pytest.mark.parametrize(
    "job", [translation.translate_long_notes, steps.batch_generate]
)
def test_repeated_actions_do_not_rerun_inference(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "in",
        clinical_notes=[(i, None, None, None, f"note {i}") for i in range(3)],
    )
    model = RecordingModel(tmp_path)
    result = job(spark, data_dir, translator=Translator(model))
    assert sorted(result.collect()) == sorted(result.collect())
    assert model.sources() == ["note 0", "note 1", "note 2"]


def test_resumable_batches_are_sized_by_remaining_rows(spark, tmp_path, out_dir):
    rows_per_wave = spark.sparkContext.defaultParallelism * 20
    notes_df = spark.range(10 * rows_per_wave).selectExpr(
        "id AS note_id", "string(id) AS text"
    )
    run = ResumableRun(
        notes_df,
        Translator(RecordingModel(tmp_path), rows_per_task=20),
        out_dir,
        key="note_id",
    )
    assert not run.advance(max_instalments=1)
    assert rows_per_wave / 2 < run.saved().count() < 2 * rows_per_wave


def test_resumed_run_skips_saved_notes(spark, tmp_path, out_dir):
    def make_run(model, count=30):
        notes_df = spark.createDataFrame(
            [(i, f"note {i}") for i in range(count)] * 2, "note_id long, text string"
        )
        return ResumableRun(notes_df, Translator(model), out_dir, key="note_id")

    def make_recording_model(name, fail_on=None):
        (tmp_path / name).mkdir()
        return RecordingModel(tmp_path / name, fail_on)

    first_run = make_run(make_recording_model("first"))
    assert not first_run.advance(max_instalments=1)
    saved = collect_rows(first_run.saved())
    assert 0 < len(saved) < 30

    pending_notes = {f"note {i}" for i in range(30)} - {
        text.lower() for _, text in saved
    }
    failing_model = make_recording_model("crash", fail_on=max(pending_notes))
    (failing_model.folder / "broken").touch()
    with pytest.raises(Exception, match="the model is broken"):
        make_run(failing_model).advance()
    saved = collect_rows(first_run.saved())

    resumed_model = make_recording_model("last")
    assert make_run(resumed_model, count=35).advance()
    assert sorted(
        [*resumed_model.sources(), *(text.lower() for _, text in saved)]
    ) == sorted(f"note {i}" for i in range(35))

    idle_model = make_recording_model("idle")
    files_before = sorted(Path(out_dir).rglob("*"))
    assert make_run(idle_model, count=35).advance()
    assert (
        idle_model.sources() == [] and sorted(Path(out_dir).rglob("*")) == files_before
    )
    assert_same_rows(first_run.saved(), [(i, f"NOTE {i}") for i in range(35)])


def test_decode_tokens_handles_invalid_utf8_without_python_udf(
    spark, vocabulary, tmp_path
):
    # Synthetic token IDs. The first 256 are single bytes, so random sequences of them are mostly invalid UTF-8.
    rng = random.Random(0)
    id_lists = [rng.choices(range(256), k=40) for _ in range(2000)] + [
        [],
        list(range(-1, vocabulary.size + 3)),
    ]
    generations = [*enumerate(id_lists), (None, None)] * 2
    df = spark.createDataFrame(generations, "generation_id long, token_ids array<long>")
    df.write.parquet(f"{tmp_path}/generations.parquet")

    decoded_df = steps.decode_tokens(spark, str(tmp_path))

    assert (
        "EvalPython" not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        decoded_df, [*enumerate(vocabulary.decode(id_lists)), (None, None)] * 2
    )
