"""End-to-end tests that run the experiment pipeline through its single entry point."""

from statistics import mean

import numpy as np
import pytest

from pairloom.operators.translation import Translator
from pairloom.plans.stages import run_all_stages
from pairloom.streaming.arrivals import default_settings
from tests.fake_models import RecordingModel
from tests.support import load, write_tables


def test_small_test_split_is_translated_in_multiple_tasks_and_stale_stages_are_rejected(
    spark, tiny_dir, tmp_path, out_dir
):
    test_set = [(i, "폐", f"lung {i}", None) for i in range(40)]
    data_dir = write_tables(
        tmp_path / "in", tech_corpus=load(tiny_dir, "tech_corpus"), test_corpus=test_set
    )
    model = RecordingModel(tmp_path)
    skipped_stages = ["encode", "score"]
    # With input partitions this small, the train split is treated as large.
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        run_all_stages(
            spark,
            data_dir,
            out_dir,
            skipped_stages,
            translator=Translator(model, rows_per_task=10),
        )
    assert len({call["task"] for call in model.calls()}) >= 4

    with pytest.raises(ValueError, match="stage preprocess as made from other inputs"):
        run_all_stages(spark, tiny_dir, out_dir)
    with pytest.raises(ValueError, match="stage translate as made from other inputs"):
        run_all_stages(
            spark,
            data_dir,
            out_dir,
            skipped_stages,
            translator=Translator(model, seed=1),
        )
