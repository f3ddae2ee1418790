"""Jobs for distributed training and inference of a word translation model, using only the corpus.

They mirror a fine-tuning workflow (epochs, checkpoints, validation and a baseline versus tuned comparison)
with a model that supports data-parallel training.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairloom.operators import corpus, scoring, word_translation
from pairloom.operators.word_model import MIN_POSITIVE_PROBABILITY, WordModelTraining
from pairloom.plans.evaluation import BASELINE, TUNED
from pairloom.plans.preparation import (
    read_domain_pairs,
    read_radiology_pairs,
    read_raw_corpus,
)
from pairloom.sources.folders import make_unique_path, scratch_folder, store
from pairloom.sources.splits import TRAIN, VALIDATION, filter_splits

log = logging.getLogger(__name__)

# Non-medical corpus domains: information technology, electrical, electronic and mechanical engineering.
GENERAL_DOMAINS = ("ICT", "전기", "전자", "기계")
# Each word's top translation is stable after this many epochs; further training only increases its probability.
TRANSLATOR_EPOCHS = 3
# Model tables have many narrow rows. Small row groups let multiple tasks read one file in parallel.
_MODEL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


def learn_word_translations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = 5,
    min_probability: float = 0.15,
) -> DataFrame:
    """Learn English-to-Korean word translation probabilities from the medical train split."""
    path = f"{out_dir or make_unique_path(spark, 'word-translations')}/word_translations.parquet"
    lexicon_df = _train_and_save_lexicon(
        read_domain_pairs(spark, data_dir, splits=[TRAIN]),
        path,
        epochs,
        min_probability,
    )
    return lexicon_df.toDF("en_word", "ko_word", "probability")


def validation_loss_by_epoch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 5
) -> DataFrame:
    """Compute the word model's train and validation loss per epoch to show when it stops improving.

    An interrupted run resumes from its last checkpoint when given the same ``out_dir``.
    """
    checkpoint_dir = (
        f"{out_dir or make_unique_path(spark, 'validated-training')}/checkpoints"
    )
    return WordModelTraining(read_domain_pairs(spark, data_dir), checkpoint_dir).losses(
        epochs
    )


def train_translation_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = TRANSLATOR_EPOCHS,
) -> DataFrame:
    """Train a translator on the medical train split, save it, and translate the validation split with the saved model.

    The validation scores are logged and saved next to the model.
    """
    out_dir = out_dir or make_unique_path(spark, "translation-model")
    lexicon_df = _train_and_save_lexicon(
        read_domain_pairs(spark, data_dir, splits=[TRAIN]),
        f"{out_dir}/model.parquet",
        epochs,
    )
    validation_df = read_domain_pairs(spark, data_dir, splits=[VALIDATION])
    translations_df = store(
        word_translation.translate_words(validation_df, lexicon_df),
        f"{out_dir}/translations.parquet",
    )
    _report_scores(
        scoring.evaluate(
            _with_references(translations_df, validation_df), thesaurus=None
        ),
        out_dir,
    )
    return translations_df


def adapt_model_to_domain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    general_domains: Sequence[str] = GENERAL_DOMAINS,
    epochs: int = TRANSLATOR_EPOCHS,
) -> DataFrame:
    """Train a general-domain baseline, fine-tune it on medical pairs, and translate the radiology test set with both.

    Both models are saved. Their BLEU and METEOR scores and the gains over the baseline are logged and saved.
    """
    out_dir = out_dir or make_unique_path(spark, "domain-tuning")
    general_df = filter_splits(read_raw_corpus(spark, data_dir), [TRAIN]).where(
        col("domain").isin(*general_domains)
    )
    general_pairs_df = corpus.to_pairs(general_df, "en", "ko", keep=["split"])
    base_model = _train_and_save_lexicon(
        general_pairs_df, f"{out_dir}/{BASELINE}/model.parquet", epochs
    )
    medical_pairs_df = read_domain_pairs(spark, data_dir, splits=[TRAIN])
    retrained_model = _train_and_save_lexicon(
        medical_pairs_df,
        f"{out_dir}/{TUNED}/retrained_words.parquet",
        epochs,
        start=base_model,
    )
    tuned_model = _save_model(
        word_translation.merge_lexicons(base_model, retrained_model),
        f"{out_dir}/{TUNED}/model.parquet",
    )

    test_df = read_radiology_pairs(spark, data_dir)
    models = {BASELINE: base_model, TUNED: tuned_model}
    outputs_by_system = {
        name: word_translation.translate_words(test_df, model)
        for name, model in models.items()
    }
    combined_df = corpus.stack(outputs_by_system, label="system").select(
        "pair_id", "system", "input", "translated"
    )
    translations_df = store(combined_df, f"{out_dir}/translations.parquet")

    scores_df = scoring.evaluate(
        _with_references(translations_df, test_df), thesaurus=None, by=["system"]
    )
    metrics = ("bleu", "meteor")
    pivoted_df = (
        scores_df.groupBy()
        .pivot("system", [BASELINE, TUNED])
        .agg(*(F.max(name).alias(name) for name in metrics))
    )
    gain_cols = {
        f"{name}_gain": col(f"{TUNED}_{name}") - col(f"{BASELINE}_{name}")
        for name in metrics
    }
    _report_scores(pivoted_df.withColumns(gain_cols), out_dir)
    return translations_df


def _train_and_save_lexicon(
    pairs_df: DataFrame,
    path: str,
    epochs: int,
    min_probability: float = MIN_POSITIVE_PROBABILITY,
    start: DataFrame | None = None,
) -> DataFrame:
    """Train a lexicon and save it to ``path``, unpruned by default. The larger training checkpoints are discarded."""
    with scratch_folder(pairs_df.sparkSession, "checkpoints") as checkpoint_dir:
        return _save_model(
            WordModelTraining(pairs_df, checkpoint_dir, start).table(
                epochs, min_probability
            ),
            path,
        )


def _save_model(lexicon_df: DataFrame, path: str) -> DataFrame:
    return store(lexicon_df, path, **_MODEL_WRITE_OPTIONS)


def _with_references(translations_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    return translations_df.join(pairs_df.select("pair_id", "output"), "pair_id")


def _report_scores(scores_df: DataFrame, out_dir: str) -> None:
    """Save and log one row of scores."""
    log.info(
        "Scores: %s", store(scores_df, f"{out_dir}/scores.parquet").first().asDict()
    )
