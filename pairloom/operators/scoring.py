"""BLEU and METEOR for tables with a hypothesis in ``translated`` and a reference in ``output``.

Each row is reduced map-side to a dozen additive statistics. Only those statistics are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline_outer,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    row_number,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from pairloom.functions import bleu, meteor
from pairloom.functions.multisets import multiset_intersection
from pairloom.functions.ngrams import metric_tokens, ngrams
from pairloom.operators.alignment import Thesaurus, with_alignment
from pairloom.operators.layout import repartition_if_small
from pairloom.sources.tables import require_columns

SCORED_COLUMNS = ("translated", "output")

# Sufficient statistics for both corpus scores. ``meteor_sum`` is a decimal, so that its total is independent of
# summation order and a row's contribution can be subtracted exactly.
STATISTICS = ("n_scored", "meteor_sum", *bleu.COUNTS)


def with_reference(results_df: DataFrame) -> DataFrame:
    """Filter to rows that have a reference. A null hypothesis is kept and scored as an empty translation."""
    return require_columns(results_df, SCORED_COLUMNS, "The table to score").where(
        isnotnull("output")
    )


def with_tokens(results_df: DataFrame) -> DataFrame:
    """Add ``hyp_tokens`` and ``ref_tokens``, and their lengths ``hyp_len`` and ``ref_len``."""
    df = repartition_if_small(
        require_columns(results_df, SCORED_COLUMNS, "The table to score")
    )
    return reduce(_add_columns, _token_columns(), df)


def with_bleu_counts(tokenized: DataFrame) -> DataFrame:
    """Add the additive BLEU counts to the result of ``with_tokens``."""
    return reduce(_add_columns, _bleu_columns(), tokenized)


def with_meteor(tokenized: DataFrame, thesaurus: Thesaurus | None) -> DataFrame:
    """Add ``alignment``, ``matches``, ``chunks`` and ``meteor`` to the result of ``with_tokens``."""
    return reduce(_add_columns, _meteor_columns(), with_alignment(tokenized, thesaurus))


def row_statistics(results_df: DataFrame, thesaurus: Thesaurus | None) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``meteor`` to each row. All are zero for a row without a reference."""
    has_reference = isnotnull("output")
    masked_df = require_columns(
        results_df, SCORED_COLUMNS, "The table to score"
    ).withColumns(
        {
            "translated": when(has_reference, col("translated")),
            "n_scored": has_reference.cast("int"),
        }
    )
    scored_df = with_meteor(with_bleu_counts(with_tokens(masked_df)), thesaurus)
    return scored_df.withColumn("meteor_sum", col("meteor").cast("decimal(18, 15)"))


def sum_statistics(
    stats_df: DataFrame, by: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Sum ``STATISTICS`` and the columns in ``also`` per group. The result can be re-aggregated."""
    sum_cols = [*STATISTICS, *also]
    return stats_df.groupBy(*by).sum(*sum_cols).toDF(*by, *sum_cols)


def with_scores(totals_df: DataFrame) -> DataFrame:
    """Add corpus ``bleu``, mean ``meteor`` and ``length_ratio`` to summed statistics; null if nothing was scored."""
    return totals_df.withColumns(
        {
            "bleu": when(col("n_scored") > 0, bleu.score()),
            "meteor": try_divide(col("meteor_sum").cast("double"), "n_scored"),
            "length_ratio": bleu.length_ratio(),
        }
    )


def score_groups(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_scored``, ``bleu``, ``meteor`` and ``length_ratio`` per group."""
    return with_scores(sum_statistics(stats_df, by)).select(
        *by, "n_scored", "bleu", "meteor", "length_ratio"
    )


def bleu_totals(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that sum the BLEU counts, preserving their column names."""
    return [F.expr(f"sum({prefix}{name}) AS {prefix}{name}") for name in bleu.COUNTS]


def evaluate(
    results_df: DataFrame, thesaurus: Thesaurus | None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute BLEU and METEOR per group or overall. Rows without a reference count only towards ``n_skipped``."""
    stats_df = row_statistics(results_df, thesaurus).withColumn(
        "n_skipped", 1 - col("n_scored")
    )
    totals_df = sum_statistics(stats_df, by, also=["n_skipped"]).fillna(
        0, ["n_scored", "n_skipped"]
    )
    return with_scores(totals_df).select(*by, "n_scored", "n_skipped", "bleu", "meteor")


def compute_ngram_statistics(results_df: DataFrame, key: str) -> DataFrame:
    """Return clipped matches and hypothesis and reference n-gram counts per scored row and order ``n`` (1 to 4)."""
    counts_df = with_bleu_counts(with_tokens(with_reference(results_df)))
    per_order_df = counts_df.select(
        key,
        "hyp_len",
        "ref_len",
        posexplode_outer("ngram_matches").alias("index", "matches"),
    )
    n = col("index") + 1
    return per_order_df.select(
        key,
        n.alias("n"),
        col("matches").cast("long"),
        *(
            bleu.ngram_count(col(f"{side}_len"), n).cast("long").alias(f"{side}_ngrams")
            for side in ("hyp", "ref")
        ),
    )


def build_bleu_report(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report corpus BLEU and its components per group."""
    totals_df = (
        with_bleu_counts(with_tokens(with_reference(results_df)))
        .groupBy(*by)
        .agg(*bleu_totals())
    )
    return totals_df.select(
        *by,
        *(expr.alias(name) for name, expr in _bleu_component_columns().items()),
        *_lengths(),
    )


def build_full_report(results_df: DataFrame, thesaurus: Thesaurus | None) -> DataFrame:
    """Return one row with scored and skipped counts, plus METEOR, BLEU and its components (null if none scored)."""
    stats_df = row_statistics(results_df, thesaurus).withColumn(
        "n_skipped", 1 - col("n_scored")
    )
    totals_df = with_scores(sum_statistics(stats_df, [], also=["n_skipped"]).fillna(0))
    components = (
        when(col("n_scored") > 0, expr).alias(name)
        for name, expr in _bleu_component_columns().items()
    )
    return totals_df.select("n_scored", "n_skipped", "meteor", *components, *_lengths())


def _bleu_component_columns() -> dict[str, Column]:
    return {
        "bleu": bleu.score(),
        **{f"p{n}": bleu.precision(n) for n in bleu.ORDERS},
        "brevity_penalty": bleu.brevity_penalty(),
        "length_ratio": bleu.length_ratio(),
    }


def _lengths() -> list[Column]:
    return [
        col("hyp_len").alias("translation_length"),
        col("ref_len").alias("reference_length"),
    ]


def get_aligned_words(
    results_df: DataFrame, thesaurus: Thesaurus | None, key: str
) -> DataFrame:
    """Return one row per aligned word, with its zero-based hypothesis and reference positions and matching stage."""
    aligned_df = with_alignment(
        with_tokens(results_df.dropna(subset=list(SCORED_COLUMNS))), thesaurus
    )
    words_df = aligned_df.select(
        key, posexplode_outer("alignment").alias("hyp_pos", "match")
    ).where(isnotnull("match"))
    stage = get(lit(list(meteor.STAGES)), col("match.stage").cast("int"))
    return words_df.select(key, "hyp_pos", "match.ref_pos", stage.alias("stage"))


def build_meteor_report(
    results_df: DataFrame, thesaurus: Thesaurus | None, by: Sequence[str] = ()
) -> DataFrame:
    """Report, per group, mean METEOR, match counts by stage and mean METEOR using only exact matches."""
    scored_df = with_meteor(with_tokens(with_reference(results_df)), thesaurus)
    scored_df = reduce(_add_columns, _meteor_columns("exact"), scored_df)
    stage_totals = (
        F.sum(meteor.count_matches(meteor.ref_positions("alignment", stage))).alias(
            f"{stage}_matches"
        )
        for stage in meteor.STAGES
    )
    means = (avg(name).alias(name) for name in ("meteor", "meteor_exact"))
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_scored"), *stage_totals, *means
    )


def find_most_missed_ngrams(
    results_df: DataFrame, by: Sequence[str], orders: Sequence[int], top_k: int
) -> DataFrame:
    """Return the ``top_k`` reference n-grams most often missing from the hypotheses, per group and order.

    An n-gram's miss count is its reference count minus its clipped matches. Both are partially aggregated before
    the shuffle, and each task then emits only its local ``top_k`` candidates.
    """

    def build_signed_ngrams(hyp: Column, ref: Column) -> Column:
        grams_by_sign = {1: ref, -1: multiset_intersection(hyp, ref)}
        return array(
            *(
                struct(lit(sign).alias("sign"), grams.alias("grams"))
                for sign, grams in grams_by_sign.items()
            )
        )

    hyp_grams, ref_grams = (
        array(*(ngrams(col(side), n) for n in orders))
        for side in ("hyp_tokens", "ref_tokens")
    )
    occurrences_df = (
        with_tokens(with_reference(results_df))
        .select(
            *by,
            explode(
                map_from_arrays(
                    lit(list(orders)),
                    zip_with(hyp_grams, ref_grams, build_signed_ngrams),
                )
            ),
        )
        .select(*by, col("key").alias("n"), inline_outer("value"))
        .select(*by, "n", "sign", explode("grams").alias("gram"))
    )
    totals_df = occurrences_df.groupBy(*by, "n", "gram").agg(
        F.sum("sign").alias("missed"), count_if(col("sign") > 0).alias("ref_count")
    )
    rank = row_number().over(
        Window.partitionBy(*by, "n").orderBy(desc("missed"), "gram")
    )
    ranked_df = totals_df.where("missed > 0").select(
        *by, "n", rank.alias("place"), "gram", "missed", "ref_count"
    )
    return ranked_df.where(col("place") <= top_k)


def _add_columns(table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return table.withColumns(columns)


# Each function below returns sets of columns to apply in order, as later sets depend on earlier ones. They are cached
# because building the expressions takes thousands of JVM calls, which a stream would repeat for every micro-batch.


@cache
def _token_columns() -> tuple[dict[str, Column], ...]:
    return (
        {
            "hyp_tokens": metric_tokens("translated"),
            "ref_tokens": metric_tokens("output"),
        },
        {"hyp_len": size("hyp_tokens"), "ref_len": size("ref_tokens")},
    )


@cache
def _bleu_columns() -> tuple[dict[str, Column], ...]:
    matches = {f"matches_{n}": get("ngram_matches", n - 1) for n in bleu.ORDERS}
    totals = {f"ngrams_{n}": bleu.ngram_count(col("hyp_len"), n) for n in bleu.ORDERS}
    return {
        "ngram_matches": bleu.count_clipped_matches(
            col("hyp_tokens"), col("ref_tokens")
        )
    }, matches | totals


@cache
def _meteor_columns(stage: str | None = None) -> tuple[dict[str, Column], ...]:
    """Build the ``matches``, ``chunks`` and ``meteor`` columns. For a single stage, suffix them with its name."""
    positions_col, matches_col, chunks_col, score_col = (
        f"{name}_{stage}" if stage else name
        for name in ("positions", "matches", "chunks", "meteor")
    )
    return (
        {positions_col: meteor.ref_positions("alignment", stage)},
        {
            matches_col: meteor.count_matches(positions_col),
            chunks_col: meteor.count_chunks(positions_col),
        },
        {
            score_col: meteor.score(
                *map(col, (matches_col, chunks_col, "hyp_len", "ref_len"))
            )
        },
    )
