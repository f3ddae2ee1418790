"""Checks of translations against a glossary of ``term``, preferred ``korean`` and accepted ``variants``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    count_if,
    create_map,
    exists,
    explode,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
)

from pairloom.functions.wording import extract_english_words, extract_korean_words
from pairloom.operators.layout import BROADCAST_LIMIT_BYTES
from pairloom.operators.skew import join_salted, join_word_list


def with_glossary_terms(
    df: DataFrame, glossary_df: DataFrame, text_col: str, name: str
) -> DataFrame:
    """Join each text's words to the glossary and add the matching (term, korean) entries; null if none match."""
    keyed_df = df.withColumn("_text_hash", xxhash64(text_col))
    words_df = keyed_df.select(
        "_text_hash", explode(extract_english_words(text_col)).alias("term")
    ).distinct()
    matched_df = join_salted(words_df, glossary_df.select("term", "korean"), "term")
    entries_df = matched_df.groupBy("_text_hash").agg(
        collect_list(array("term", "korean")).alias(name)
    )
    return join_salted(keyed_df, entries_df, "_text_hash", "left").drop("_text_hash")


def compute_term_accuracy(
    outputs_df: DataFrame,
    glossary_df: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute, per system and term, the share of rows with the term in their source that use an accepted translation.

    Accepted translations are matched as substrings, because Korean attaches particles to its nouns.
    """
    terms_df = glossary_df.select("term", _accepted_translations().alias("renderings"))
    source_words_df = outputs_df.select(
        "system", "translated", explode(extract_english_words("input")).alias("term")
    )
    mentions_df = join_word_list(
        source_words_df, terms_df, "term", limit=broadcast_limit
    )
    has_target_term = exists(
        "renderings", lambda target_term: contains("translated", target_term)
    )
    counts_df = mentions_df.groupBy("system", "term").agg(
        count("*").alias("n_mentions"), count_if(has_target_term).alias("n_rendered")
    )
    return counts_df.withColumn("accuracy", col("n_rendered") / col("n_mentions"))


def find_hallucinated_terms(
    outputs_df: DataFrame,
    glossary_df: DataFrame,
    stems_df: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Find, per unique ``key``, the glossary terms in the translation that have no corresponding word in the source.

    A single lookup table maps words of both languages to target terms, so the input is read and joined only once.
    """
    term_pairs_df = glossary_df.select(
        "term", explode(_accepted_translations()).alias("rendering")
    )
    target_terms_df = term_pairs_df.select("rendering").distinct()
    inflected_df = stems_df.select("word", col("stem").alias("rendering")).join(
        target_terms_df, "rendering", "left_semi"
    )
    lookup_df = (
        term_pairs_df.selectExpr("term AS word", "'source' AS side", "rendering")
        .union(target_terms_df.selectExpr("rendering", "'translation'", "rendering"))
        .union(inflected_df.selectExpr("word", "'translation'", "rendering"))
    )
    words_by_side = create_map(
        lit("source"),
        extract_english_words("input"),
        lit("translation"),
        extract_korean_words("translated"),
    )
    texts_df = outputs_df.select(key, explode(words_by_side).alias("side", "words"))
    words_df = texts_df.select(
        key, "side", posexplode_outer("words").alias("place", "word")
    )

    def collect_target_terms(side: str) -> Column:
        return collect_set(when(col("side") == side, col("rendering")))

    return (
        join_word_list(words_df, lookup_df, ["word", "side"], "left", broadcast_limit)
        # Drop unmatched words, except the first source word, so that every key stays in the result.
        .where("rendering IS NOT NULL OR side = 'source' AND coalesce(place, 0) = 0")
        .groupBy(key)
        .agg(
            sort_array(
                array_except(
                    collect_target_terms("translation"), collect_target_terms("source")
                )
            ).alias("invented")
        )
        .withColumn("has_invented", size("invented") > 0)
    )


def _accepted_translations() -> Column:
    """Return a term's accepted translations, excluding nulls and empty strings."""
    translations = concat(array("korean"), coalesce("variants", array()))
    return array_remove(array_compact(translations), "")
