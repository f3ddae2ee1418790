"""Single-pass bootstrap confidence intervals for scores computed from sums (Koehn 2004), without duplicating rows.

When sampling n of n rows with replacement, each row's draw count converges to Poisson(1) as n grows (Chamandy et al.
2012). These weights are derived from a hash of the row id, so they need no coordination between tasks and do not
depend on row order, partitioning or retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, when, xxhash64

RESAMPLES = 2000
CONFIDENCE = 0.95

# Keep chunks small enough for their weights to fit in the CPU cache.
_ROWS_PER_CHUNK = 64
# Maximum groups buffered per task. Partial sums for additional groups are emitted immediately.
_GROUPS_IN_MEMORY = 256
# Round interval bounds so that floating-point summation order does not affect them.
_DECIMALS = 10


def compute_resampled_sums(
    df: DataFrame,
    group_col: str,
    id_col: str,
    value_cols: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Compute ``n_rows`` and the sums of ``value_cols``, grouped by the string column ``group_col`` and ``resample``.

    Resample 0 is the original data. Empty resamples are omitted.
    """
    sum_cols = ["n_rows", *value_cols]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        poisson_quantiles = _build_poisson_quantiles()
        for batch in batches:
            groups = batch[group_col].dictionary_encode(null_encoding="encode")
            hashes = batch["row_hash"].to_numpy().view(np.uint64)
            values = np.column_stack(
                [np.ones(len(batch)), *(batch[name].to_numpy() for name in value_cols)]
            )
            for group_index, group in enumerate(groups.dictionary.to_pylist()):
                mask = groups.indices.to_numpy() == group_index
                totals[group] = totals.get(group, 0) + _compute_weighted_sums(
                    hashes[mask], values[mask], resamples, poisson_quantiles
                )
                if len(totals) > _GROUPS_IN_MEMORY:
                    yield to_record_batch(*totals.popitem())
        yield from starmap(to_record_batch, totals.items())

    def to_record_batch(group: str | None, sums: np.ndarray) -> pa.RecordBatch:
        key_arrays = [
            pa.array([group] * len(sums), pa.string()),
            np.arange(len(sums), dtype=np.int32),
        ]
        return pa.record_batch(
            [*key_arrays, *sums.T], names=[group_col, "resample", *sum_cols]
        )

    hashed_df = df.select(
        group_col, xxhash64(lit(seed), id_col).alias("row_hash"), *value_cols
    )
    schema = ", ".join(
        [
            f"{group_col} string",
            "resample int",
            *(f"{name} double" for name in sum_cols),
        ]
    )
    sums_df = (
        hashed_df.mapInArrow(aggregate_partition, schema)
        .groupBy(group_col, "resample")
        .sum(*sum_cols)
    )
    return sums_df.toDF(group_col, "resample", *sum_cols).where("n_rows > 0")


def compute_confidence_intervals(
    sums_df: DataFrame,
    group_col: str,
    scores: Mapping[str, Column],
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return ``n_rows`` and each score with its ``NAME_low`` and ``NAME_high`` bounds per group of resampled sums."""
    is_original = col("resample") == 0
    tail = (1 - confidence) / 2
    agg_exprs = [F.max(when(is_original, col("n_rows"))).cast("long").alias("n_rows")]
    for name in scores:
        bounds = percentile(when(~is_original, col(name)), [tail, 1 - tail])
        agg_exprs.append(F.max(when(is_original, col(name))).alias(name))
        agg_exprs += [
            F.round(bounds[i], _DECIMALS).alias(f"{name}_{suffix}")
            for i, suffix in enumerate(("low", "high"))
        ]
    return sums_df.withColumns(dict(scores)).groupBy(group_col).agg(*agg_exprs)


def _build_poisson_quantiles() -> np.ndarray:
    """Build a lookup table mapping each of the 65,536 uniform 16-bit values to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _compute_weighted_sums(
    hashes: np.ndarray,
    values: np.ndarray,
    resamples: int,
    poisson_quantiles: np.ndarray,
) -> np.ndarray:
    """Return the unweighted column sums of ``values``, followed by the weighted sums for each resample."""
    sums = np.zeros((resamples, values.shape[1]))
    for start in range(0, len(hashes), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        uniform = _generate_splitmix64(hashes[chunk], math.ceil(resamples / 4)).view(
            np.uint16
        )[:, :resamples]
        sums += poisson_quantiles.take(uniform).astype(np.float64).T @ values[chunk]
    return np.vstack([values.sum(axis=0), sums])


def _generate_splitmix64(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` outputs of the SplitMix64 generator (Steele et al. 2014) for each seed."""
    states = seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        states ^= states >> shift
        states *= np.uint64(multiplier)
    return states ^ (states >> 31)
