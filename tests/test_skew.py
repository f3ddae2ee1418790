"""Tests for joins and running totals with hot keys."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from pairloom.operators.skew import join_salted, with_prefix_sum
from pairloom.streaming.arrivals import default_settings
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(12_000).selectExpr(
        "id", "CASE WHEN id < 6000 THEN 7 WHEN id < 11000 THEN id % 900 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(600).selectExpr("int(id div 2) AS key", "id AS value")
    assert_same_rows(
        join_salted(rows, lookup_df, "key", how), rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, conf):
        joined_df = join_salted(rows, spark.range(900).toDF("key"), "key").withColumn(
            "task", spark_partition_id()
        )
        assert len({row.task for row in joined_df.collect() if row.key == 7}) >= 4


def test_prefix_sums_accumulate_across_buckets_within_each_group(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    prefix_sums_df = with_prefix_sum(
        df, "before", col("id"), expr("id div 7"), ["id"], ["side"]
    )
    groups = range(0, 100, 2), range(1, 100, 2)
    expected = [pair for ids in groups for pair in zip(ids, accumulate(ids, initial=0))]
    assert_same_rows(prefix_sums_df.select("id", "before"), expected)
