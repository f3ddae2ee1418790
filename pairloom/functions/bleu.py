"""Corpus BLEU-4 (Papineni et al. 2002), split into additive per-row counts and a formula over their totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, lit, size, try_divide, zip_with

from pairloom.functions.multisets import multiset_intersection
from pairloom.functions.ngrams import ngrams

ORDERS = (1, 2, 3, 4)

# Names of the additive count columns. The formulas below read these columns, with an optional prefix.
COUNTS = (
    "hyp_len",
    "ref_len",
    *(f"matches_{n}" for n in ORDERS),
    *(f"ngrams_{n}" for n in ORDERS),
)


def count_clipped_matches(hyp_tokens: Column, ref_tokens: Column) -> Column:
    """Count matching hypothesis n-grams per order, clipping each n-gram's count to its count in the reference."""
    hyp_ngrams, ref_ngrams = (
        array(*(ngrams(tokens, n) for n in ORDERS))
        for tokens in (hyp_tokens, ref_tokens)
    )
    return zip_with(
        hyp_ngrams, ref_ngrams, lambda hyp, ref: size(multiset_intersection(hyp, ref))
    )


def ngram_count(num_tokens: Column, n: Column | int) -> Column:
    """Return the number of n-grams in a text of ``num_tokens`` tokens."""
    return greatest(num_tokens - (n - 1), lit(0))


def precision(n: int, prefix: str = "") -> Column:
    """Compute the modified n-gram precision, or 0 if there are no hypothesis n-grams."""
    return expr(f"coalesce(try_divide({prefix}matches_{n}, {prefix}ngrams_{n}), 0D)")


def brevity_penalty(prefix: str = "") -> Column:
    """Compute the brevity penalty, which keeps short hypotheses from scoring well on precision alone."""
    hyp, ref = f"{prefix}hyp_len", f"{prefix}ref_len"
    return expr(
        f"CASE WHEN {hyp} = 0 THEN 0D WHEN {hyp} > {ref} THEN 1D ELSE exp(1 - {ref} / {hyp}) END"
    )


def length_ratio(prefix: str = "") -> Column:
    """Compute the ratio of hypothesis tokens to reference tokens, or null if the reference is empty."""
    return try_divide(f"{prefix}hyp_len", f"{prefix}ref_len")


def score(prefix: str = "") -> Column:
    """Compute unsmoothed BLEU in [0, 1]. The score is 0 if any n-gram order has no matches."""
    product = precision(ORDERS[0], prefix)
    for n in ORDERS[1:]:
        product *= precision(n, prefix)
    return brevity_penalty(prefix) * F.pow(product, 1 / len(ORDERS))
