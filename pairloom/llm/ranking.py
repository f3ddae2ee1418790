"""Distributed row numbering within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from pairloom.llm.staging import Stage
from pairloom.operators.layout import broadcast_if_small


def with_positions(
    df: DataFrame, key: str, order: Sequence[str], stage: Stage
) -> DataFrame:
    """Add each row's zero-based ``position`` in its ``key`` group, sorted by ``order``, and the group size as ``width``.

    A window function would send a whole group to one task. Instead, the data is split into sorted range partitions of
    similar size and staged, and only the partition row counts are accumulated per group. ``key`` must not be null.
    """
    sorted_df = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    sorted_df = stage(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(key)
    n_preceding = F.sum("n_rows").over(window.orderBy("_range")) - col("n_rows")
    counts = sorted_df.groupBy(key, "_range").agg(
        count("*").alias("n_rows"), F.min("_row").alias("first_row")
    )
    offset = (n_preceding - col("first_row")).alias("_shift")
    group_size = F.sum("n_rows").over(window).alias("width")
    joined = sorted_df.join(
        broadcast_if_small(stage(counts.select(key, "_range", offset, group_size))),
        [key, "_range"],
    )
    return joined.select(*df.columns, expr("_row + _shift").alias("position"), "width")
