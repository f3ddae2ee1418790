"""Entry point for the end-to-end experiment pipeline: preprocess, encode, translate the test split and score."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from pairloom.models.vocabulary import Vocabulary, default_vocabulary
from pairloom.operators import corpus, scoring
from pairloom.operators.layout import repartition_if_small
from pairloom.operators.training_set import SEQUENCE_LENGTH
from pairloom.operators.translation import Translator
from pairloom.plans.encoding import save_training_set
from pairloom.plans.evaluation import read_thesaurus
from pairloom.plans.preparation import get_processed_dataset, save_selected_pairs
from pairloom.plans.translation import build_glossary_translator
from pairloom.sources.folders import (
    exists,
    make_unique_path,
    read_json,
    get_fingerprint,
    store,
    write_json,
)
from pairloom.sources.splits import TEST, TRAIN, TRAINING_SPLITS, VALIDATION
from pairloom.sources.tables import resolve_table_path

log = logging.getLogger(__name__)

STAGES = ("preprocess", "encode", "translate", "score")

_METRIC_TYPES = {
    **dict.fromkeys(["n_train", "n_validation", "n_test", "train_tokens"], "long"),
    **dict.fromkeys(["bleu", "meteor"], "double"),
}


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip: Collection[str] = (),
    vocabulary: Vocabulary | None = None,
    translator: Translator | None = None,
) -> DataFrame:
    """Run the stages in order, each reading upstream outputs from ``out_dir``, and return one row of metrics.

    Any stage except the first can be listed in ``skip``; its metrics are then null. The run stops at the first failure.
    Completed stages are not recomputed, so rerunning with the same ``out_dir`` resumes the pipeline.
    The run fails fast if a saved stage was built from different tables, a different vocabulary or a different model.
    """
    if not set(skip) <= set(STAGES[1:]):
        raise ValueError(f"Only these stages can be skipped: {', '.join(STAGES[1:])}.")
    out_dir, vocabulary = (
        out_dir or make_unique_path(spark, "experiment"),
        vocabulary or default_vocabulary(),
    )
    run = _PipelineRun(spark, data_dir, out_dir, vocabulary, translator)
    manifest_paths = {stage: f"{out_dir}/stages/{stage}.json" for stage in STAGES}
    manifests = {
        stage: read_json(spark, path)
        for stage, path in manifest_paths.items()
        if exists(spark, path)
    }
    if "score" not in skip and "translate" in skip and "translate" not in manifests:
        raise ValueError(
            "There are no saved translations to score; run or skip translate and score together."
        )
    inputs = {stage: run.inputs_of(stage) for stage in STAGES if stage not in skip}
    if stale_stages := [
        stage
        for stage in inputs
        if stage in manifests and manifests[stage]["inputs"] != inputs[stage]
    ]:
        raise ValueError(
            f"{out_dir} holds the stage {stale_stages[0]} as made from other inputs. Use a new folder."
        )

    for stage in STAGES:
        if stage in skip or stage in manifests:
            log.info(
                "Stage %s is %s.",
                stage,
                "skipped" if stage in skip else "already saved",
            )
        else:
            manifests[stage] = {
                "inputs": inputs[stage],
                "figures": getattr(run, stage)(),
            }
            write_json(spark, manifest_paths[stage], manifests[stage])
            log.info("Stage %s is done.", stage)
    metrics = {
        name: value
        for manifest in manifests.values()
        for name, value in manifest["figures"].items()
    }
    return spark.range(1).select(
        *(
            lit(metrics.get(name)).cast(dtype).alias(name)
            for name, dtype in _METRIC_TYPES.items()
        )
    )


@dataclass(frozen=True)
class _PipelineRun:
    """A pipeline run with one method named after each stage. Each writes its output and returns its metrics."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    vocabulary: Vocabulary
    translator: Translator | None

    def preprocess(self) -> dict:
        pairs_df = corpus.normalize_pairs(
            save_selected_pairs(self.spark, self.data_dir, self.out_dir)
        )
        observation = Observation()
        count_exprs = (
            count_if(col("split") == name).alias(f"n_{name}")
            for name in (TRAIN, VALIDATION, TEST)
        )
        get_processed_dataset(self.spark, self.out_dir).write(
            pairs_df.observe(observation, *count_exprs)
        )
        return observation.get

    def encode(self) -> dict:
        encoded_df = save_training_set(
            repartition_if_small(self._pairs(*TRAINING_SPLITS)),
            self.out_dir,
            self.vocabulary,
        )
        # Equivalent to summing the attention masks, but avoids reading the mask column.
        non_padding_tokens = F.sum(least("n_tokens", lit(SEQUENCE_LENGTH)))
        return {
            "train_tokens": encoded_df.where(col("split") == TRAIN)
            .agg(non_padding_tokens)
            .first()[0]
            or 0
        }

    def translate(self) -> dict:
        translator = self.translator or build_glossary_translator(
            self.spark, self.data_dir, self.vocabulary
        )
        store(
            translator.translate(self._pairs(TEST), "input", key="pair_id"),
            f"{self.out_dir}/translations.parquet",
        )
        return {}

    def score(self) -> dict:
        translations_df = self.spark.read.parquet(
            f"{self.out_dir}/translations.parquet"
        )
        scores_df = scoring.evaluate(
            translations_df, read_thesaurus(self.spark, self.data_dir)
        )
        return store(scores_df, f"{self.out_dir}/scores.parquet").first().asDict()

    def inputs_of(self, stage: str) -> list:
        """Return fingerprints of a stage's inputs, excluding upstream stage outputs."""
        if stage == "preprocess":
            return self._stamps("tech_corpus", "test_corpus")
        if stage == "score":
            return self._stamps("word_stems", "word_synonyms")
        if stage == "translate" and self.translator:
            return [self.translator.description]
        return [
            self.vocabulary.fingerprint,
            *(self._stamps("glossary") if stage == "translate" else []),
        ]

    def _stamps(self, *tables: str) -> list:
        return [
            get_fingerprint(
                self.spark, resolve_table_path(self.spark, self.data_dir, name)
            )
            for name in tables
        ]

    def _pairs(self, *splits: str) -> DataFrame:
        return get_processed_dataset(self.spark, self.out_dir).read(*splits)
