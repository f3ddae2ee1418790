"""Join-based word-by-word translation using a lexicon of ``source_word``, ``target_word`` and ``probability``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from pairloom.functions.ngrams import metric_tokens
from pairloom.operators.layout import (
    BROADCAST_LIMIT_BYTES,
    repartition_if_small,
    with_columns_once,
)
from pairloom.operators.skew import join_word_list
from pairloom.sources.folders import make_unique_path, scratch_folder, store

_WORD_WITHOUT_DIGITS = r"^(?=.*\p{L})\P{N}+$"
# Nearly every word has a translation at or above this probability, and no word can have more than 100 of them.
_LIKELY_PROBABILITY_THRESHOLD = 0.01
_DIGITS = 9


def filter_word_entries(lexicon: DataFrame) -> DataFrame:
    """Keep only word-to-word lexicon entries, so numbers and punctuation are never rewritten or introduced."""
    is_word = col("source_word").rlike(_WORD_WITHOUT_DIGITS)
    return lexicon.where(is_word & col("target_word").rlike(_WORD_WITHOUT_DIGITS))


def merge_lexicons(base: DataFrame, tuned: DataFrame) -> DataFrame:
    """Union the tuned lexicon with the base entries for source words it does not cover."""
    tuned_words = store(
        tuned.select("source_word").distinct(),
        make_unique_path(tuned.sparkSession, "tuned-words"),
    )
    return tuned.unionByName(
        join_word_list(base, tuned_words, "source_word", "left_anti")
    )


def translate_words(
    df: DataFrame,
    lexicon: DataFrame,
    key: str = "pair_id",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Replace each word with its most likely translation, returning ``input`` and ``translated`` per unique ``key``.

    Out-of-vocabulary words are copied unchanged. Probabilities are rounded before comparison so that tie-breaking is
    deterministic across runs.
    """
    tokens = repartition_if_small(df).select(
        key, "input", posexplode_outer(metric_tokens("input")).alias("place", "word")
    )
    words = tokens.select(
        key,
        "place",
        "word",
        lower("word").alias("source_word"),
        # Keep the input text on the first token's row only, rather than duplicating it for every token.
        when(coalesce("place", lit(0)) == 0, col("input")).alias("input"),
    )
    best_translations = _get_likeliest_translations(words, lexicon, broadcast_limit)
    translated_token = struct("place", coalesce("target_word", "word").alias("word"))
    ordered_words = sort_array(collect_list(translated_token))["word"]
    aggregated = (
        join_word_list(words, best_translations, "source_word", "left", broadcast_limit)
        .groupBy(key)
        .agg(F.max("input").alias("input"), ordered_words.alias("words"))
    )
    return aggregated.select(
        key,
        "input",
        when(isnotnull("input"), _detokenize(col("words"))).alias("translated"),
    )


def _get_likeliest_translations(
    words: DataFrame, lexicon: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Return the most likely ``target_word`` for each ``source_word`` in ``words`` that has a word-to-word entry.

    A first pass over the few high-probability entries resolves most words. Only the rest need the full lexicon.
    """

    def select_best_entries(entries: DataFrame, source_words: DataFrame) -> DataFrame:
        matched = join_word_list(
            entries, source_words, "source_word", "left_semi", broadcast_limit
        )
        # Prevent the optimiser from pushing the regex filters below the join, where they would run on the whole lexicon.
        matched = with_columns_once(
            matched, {name: col(name) for name in ("source_word", "target_word")}
        )
        sort_key = struct(
            F.round("probability", _DIGITS).alias("probability"), "target_word"
        )
        return (
            filter_word_entries(matched)
            .groupBy("source_word")
            .agg(F.max(sort_key).alias("best"))
            .select("source_word", "best.*")
        )

    with scratch_folder(words.sparkSession, "wanted-words") as scratch_dir:
        distinct_words = words.select("source_word").distinct()
        source_words = store(
            distinct_words.where(col("source_word").rlike(_WORD_WITHOUT_DIGITS)),
            f"{scratch_dir}/all",
        )
        candidates = select_best_entries(
            lexicon.where(col("probability") >= _LIKELY_PROBABILITY_THRESHOLD),
            source_words,
        )
        # Use a strict comparison: an entry just below the threshold may round up and tie with one at the threshold.
        resolved = store(
            candidates.where(col("probability") > _LIKELY_PROBABILITY_THRESHOLD),
            f"{scratch_dir}/settled",
        )
        unresolved = store(
            source_words.join(resolved, "source_word", "left_anti"),
            f"{scratch_dir}/others",
        )
        best_translations = resolved.union(
            select_best_entries(lexicon, unresolved)
        ).drop("probability")
        return store(
            best_translations, make_unique_path(words.sparkSession, "likeliest-words")
        )


def _detokenize(words: Column) -> Column:
    """Join tokens with spaces and remove the extra spaces around punctuation."""
    return regexp_replace(
        array_join(words, " "), r" (?=[.,;:?!%)](?: |\z))|(?<=\() ", ""
    )
