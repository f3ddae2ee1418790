"""Joins and prefix sums that tolerate arbitrary key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pairloom.operators.layout import BROADCAST_LIMIT_BYTES, is_small

# Keys are counted in this many hash buckets, which bounds the data skew detection shuffles, collects and broadcasts.
HASH_BUCKETS = 1 << 14
MIN_ROWS_PER_SALT = 500
# A bucket is salted once it exceeds this multiple of the mean size, so at most 25% more of a table is shuffled.
SKEW_FACTOR = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_word_list(
    df: DataFrame,
    words_df: DataFrame,
    key: str | list[str],
    how: str = "inner",
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join to a word list, using a broadcast join if it is small and otherwise salting frequent words."""
    return (
        df.join(broadcast(words_df), key, how)
        if is_small(words_df, limit)
        else join_salted(df, words_df, key, how)
    )


def join_salted(
    left_df: DataFrame, right_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join that spreads each hot key of ``left_df`` over several tasks.

    Join key frequencies are counted eagerly. Rows with hot keys are then salted by a hash of their content, and only
    the matching rows of ``right_df`` are replicated for every salt value.
    """
    spark = left_df.sparkSession
    join_keys = [key] if isinstance(key, str) else key
    bucket = pmod(xxhash64(*join_keys), lit(HASH_BUCKETS))
    histogram = left_df.groupBy(bucket).count().toArrow()
    bucket_ids, counts = (column.to_pylist() for column in histogram.columns)
    rows_per_salt = max(MIN_ROWS_PER_SALT, SKEW_FACTOR * sum(counts) / HASH_BUCKETS)
    max_salts = get_shuffle_partitions(spark)
    salt_counts = {
        bucket_id: min(math.ceil(count / rows_per_salt), max_salts)
        for bucket_id, count in zip(bucket_ids, counts)
        if count > rows_per_salt
    }
    if not salt_counts:
        return left_df.join(right_df, key, how)

    salt_counts_df = broadcast(
        spark.createDataFrame(
            pa.table({"_cell": list(salt_counts), "_lanes": list(salt_counts.values())})
        )
    )
    n_salts = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_cell", bucket)
            .join(salt_counts_df, "_cell", "left")
            .select(*df.columns, salt.alias("_lane"))
        )

    # Align the join key types, because equal numbers of different types have different hashes.
    right_df = right_df.withColumns(
        {name: col(name).cast(left_df.schema[name].dataType) for name in join_keys}
    )
    salted_df = add_salt(left_df, pmod(xxhash64(*left_df.columns), n_salts))
    replicated_df = add_salt(right_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_lane"], how).drop("_lane")


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    bucket: Column,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``bucket`` and then by ``order``.

    Each window partition holds only one bucket of a group, or one total per bucket. ``df`` is read twice, and
    neither the bucket nor the group columns may be null.
    """
    bucketed_df = df.withColumn("_lane", bucket)
    keys = [*group_cols, "_lane"]
    group_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_lane")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        *keys, (F.sum("_total").over(group_window) - col("_total")).alias("_base")
    )
    prefix_sum = col("_base") + F.sum(value).over(bucket_window) - value
    return (
        bucketed_df.join(offsets_df, keys)
        .withColumn(name, prefix_sum)
        .drop("_lane", "_base")
    )
