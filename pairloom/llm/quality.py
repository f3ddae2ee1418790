"""Quality filters for documents that are too short, too repetitive, or perplexity outliers for their language."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from pairloom.llm import kneser_ney, word_grams
from pairloom.llm.batches import Columns, map_texts
from pairloom.llm.documents import select_texts
from pairloom.llm.hashing import mix64, find_duplicate_hashes
from pairloom.llm.ragged import Ragged
from pairloom.llm.staging import Stage, keep, short_lived_results, staging
from pairloom.llm.word_counts import ShardingPlan
from pairloom.llm.words import (
    compute_family_hashes,
    hash_words,
    is_space,
    dictionary_encode_lists,
    compute_rolling_hashes,
)
from pairloom.operators.layout import broadcast_if_small
from pairloom.operators.skew import join_salted, join_word_list

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, family long"
)
_WORD_SCORES = ("wording", "vocabulary")
# Quartiles are estimated from a histogram of log perplexities with this many bins per nat.
_BINS_PER_NAT = 2000
# The score of a text without content grows with its length. This cap keeps perplexities finite and limits the bin count.
MAX_NATS = 32.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for each language's accepted perplexity range.

    The range extends beyond each quartile of log perplexity by ``fence`` times the interquartile range (IQR), and by at
    least ``min_margin`` nats, so that a short text can contain an address or a quotation. A clean corpus therefore
    loses almost nothing, whereas fixed percentiles would always drop a fixed fraction. Duplicates and near-duplicates
    count once in both the quartiles and the models, so results do not depend on how often a text is duplicated.

    A byte-level model overfits on a handful of texts. For a language with fewer than ``min_texts`` distinct texts,
    spelling is therefore evaluated with the model and bounds pooled over all languages, however small that pool is.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_margin: float = 0.25
    min_texts: int = 20


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: kneser_ney.LanguageModel | None = None,
) -> DataFrame:
    """Return one row per ``doc_id`` with its metrics, ``base_failed``, ``kept``, ``perplexity`` and perplexity bounds.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by repeated trigrams. If no byte-level ``model`` is given, one is trained on the first document of each
    family (group of near-duplicates). Bounds are computed from all documents that pass the base rules.

    Perplexity is normalized per content byte: letters, digits, non-ASCII bytes, and the byte that terminates each run
    of those. Other bytes add to the loss but not the length, so padding with predictable symbols raises perplexity.

    ``wording_perplexity`` detects correctly spelled junk using a word n-gram model of all documents. Loosely similar
    copies of such junk can make each other's phrases look likely, so ``vocabulary_perplexity`` uses only the model's
    lowest order. Both have only upper bounds, because passages repeated elsewhere are left to deduplication.

    A null text is treated as empty and fails the base rules, and a null ``lang`` is treated as a separate language.
    Rows with a null id are dropped, rows are deduplicated by id, and extra columns are ignored. Texts are never
    truncated, and empty input produces no rows.
    """
    texts = select_texts(documents, "lang")
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with staging(documents.sparkSession, "quality") as stage:
        metrics = stage(
            map_texts(texts, measure, _METRICS_SCHEMA).withColumn(
                "base_failed", base_failed
            )
        )
        with short_lived_results(documents.sparkSession):
            scored = stage(
                _with_scores(
                    metrics.select("*", kneser_ney.language_key()), texts, model, stage
                )
            )
        return keep(
            _apply_quality_rules(
                scored, stage(_compute_perplexity_bounds(scored, rules)), rules
            ),
            "verdicts",
        )


def _with_scores(
    metrics: DataFrame,
    texts: DataFrame,
    model: kneser_ney.LanguageModel | None,
    stage: Stage,
) -> DataFrame:
    """Add the log perplexities ``spelling``, ``pooled``, ``wording`` and ``vocabulary``."""
    family_keys = ["language", "family"]
    members = metrics.select("language", "family", "doc_id")
    families = members.groupBy(*family_keys).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_members")
    )
    dup_families = stage(families.where("n_members > 1"))
    sharding_plan = ShardingPlan.for_corpus(
        metrics.agg(F.sum(col("n_words") + 2)).first()[0] or 0
    )
    with closing(word_grams.train(texts, dup_families, sharding_plan)) as word_model:
        word_scores = word_grams.log_perplexities(texts, word_model)
    if model is None:
        dup_ids = stage(
            join_salted(members, dup_families, family_keys)
            .where("doc_id > first_id")
            .select("doc_id")
        )
        model = kneser_ney.train(
            texts.join(broadcast_if_small(dup_ids), "doc_id", "left_anti")
        )
    spelling = kneser_ney.compute_log_perplexities(texts, model, also_pooled=True).toDF(
        "doc_id", "spelling", "pooled"
    )
    normalized = {
        name: expr(f"least({name} / content_share, {MAX_NATS}D)")
        for name in ("spelling", "pooled")
    }
    return (
        metrics.join(spelling, "doc_id")
        .join(word_scores, "doc_id")
        .withColumns(normalized)
    )


def _compute_perplexity_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``n_texts`` and each score's ``lower`` and ``upper`` bound, per ``language`` and pooled."""
    max_scores = (
        F.max(name).alias(name) for name in ("spelling", "pooled", *_WORD_SCORES)
    )
    stack_args = ", ".join(
        f"language, '{name}', {name}" for name in ("spelling", *_WORD_SCORES)
    )
    unpivot = f"stack(4, {stack_args}, {kneser_ney.POOLED_LANGUAGE_KEY}L, 'spelling', pooled) AS (language, score, value)"
    scores = (
        scored.where(~col("base_failed"))
        .groupBy("language", "family")
        .agg(*max_scores)
        .selectExpr(unpivot)
    )
    histogram = scores.groupBy(
        "language", "score", F.round(col("value") * _BINS_PER_NAT).alias("bin")
    ).count()
    score_window = Window.partitionBy("language", "score")
    cumulative_fraction = F.sum("count").over(score_window.orderBy("bin")) / F.sum(
        "count"
    ).over(score_window)

    def quantile(q: float) -> Column:
        return F.min(when(col("share_so_far") >= q, col("bin"))) / _BINS_PER_NAT

    margin = greatest(
        rules.fence * (quantile(0.75) - quantile(0.25)), lit(rules.min_margin)
    )
    bounds = struct(
        (quantile(0.25) - margin).alias("lower"),
        (quantile(0.75) + margin).alias("upper"),
    )
    bounds_by_score = map_from_entries(collect_list(struct("score", "limits")))
    return (
        histogram.withColumn("share_so_far", cumulative_fraction)
        .groupBy("language", "score")
        .agg(bounds.alias("limits"), F.sum("count").alias("n_texts"))
        .groupBy("language", "n_texts")
        .agg(bounds_by_score.alias("limits"))
    )


def _apply_quality_rules(
    scored: DataFrame, bounds: DataFrame, rules: QualityRules
) -> DataFrame:
    pooled_bounds = (
        bounds.where(col("language") == kneser_ney.POOLED_LANGUAGE_KEY)
        .select("limits.spelling")
        .scalar()
    )
    is_rare_language = zeroifnull("n_texts") < rules.min_texts
    with_bounds = join_word_list(scored, bounds, "language", "left").withColumns(
        {
            "spelling": when(is_rare_language, col("pooled")).otherwise(
                col("spelling")
            ),
            "band": when(is_rare_language, pooled_bounds).otherwise(
                col("limits.spelling")
            ),
            **{f"max_{name}": col(f"limits.{name}.upper") for name in _WORD_SCORES},
        }
    )
    in_bounds = col("spelling").between(col("band.lower"), col("band.upper"))
    in_bounds &= (col("wording") <= col("max_wording")) & (
        col("vocabulary") <= col("max_vocabulary")
    )
    return with_bounds.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & in_bounds).alias("kept"),
        "lang",
        exp("spelling").alias("perplexity"),
        exp("band.lower").alias("min_perplexity"),
        exp("band.upper").alias("max_perplexity"),
        *(
            exp(name).alias(f"{name}_perplexity")
            for score in _WORD_SCORES
            for name in (score, f"max_{score}")
        ),
    )


def measure(texts: pa.Array) -> Columns:
    """Compute the base rule counts, the content ratio, and the family hash, which near-duplicates usually share."""
    data = Ragged.of_bytes(texts)
    words = hash_words(texts)
    is_continuation_byte = data.values & 0xC0 == 0x80
    return (
        words.lengths,
        data.lengths - data.count(is_space(data.values) | is_continuation_byte),
        data.count(
            reduce(np.logical_or, (data.values == symbol for symbol in SYMBOLS))
        ),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        _content_ratio(data),
        compute_family_hashes(words).view(np.int64),
    )


def _content_ratio(texts: Ragged) -> np.ndarray:
    """Return each text's fraction of content bytes. End-of-text counts as one, since the model also predicts it."""
    data = texts.values
    is_word_byte = (
        ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[texts.offsets] = False
    return 1 - texts.count(~(is_word_byte | follows_word_byte[:-1])) / (
        texts.lengths + 1
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, distinct_lines = dictionary_encode_lists(
        pc.split_pattern(texts.fill_null(""), "\n")
    )
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(distinct_lines)).to_numpy() > 0
    )
    is_duplicate = pd.Index(
        lines.owners() * len(distinct_lines) + lines.values
    ).duplicated()
    return lines.count(is_duplicate & has_word[lines.values])


def _count_repeated_words(words: Ragged) -> np.ndarray:
    row_idx = words.owners()
    ngram_hashes = compute_rolling_hashes(words.values, REPEAT_WINDOW)
    ngram_hashes += np.repeat(
        mix64(np.arange(len(words), dtype=np.uint64)), words.lengths
    )[: len(ngram_hashes)]
    starts = np.flatnonzero(
        row_idx[: len(ngram_hashes)] == row_idx[REPEAT_WINDOW - 1 :]
    )
    repeat_starts = starts[
        np.concatenate(find_duplicate_hashes(ngram_hashes.take(starts)))
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.count(is_repeated)
