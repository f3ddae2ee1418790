"""Test review checks that have no SQL equivalent, and alternatives to broadcasting."""

from collections import Counter

from pyspark.sql.functions import col, floor
from pairloom.operators.review import sample_per_group
from pairloom.plans import review
from pairloom.sources.tables import read_table
from tests.support import load, collect_rows, write_tables


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir, tmp_path):
    tables = {
        name: load(sample_dir, name)[::-1] for name in ("test_corpus", "system_outputs")
    }
    reordered_dir = write_tables(tmp_path, **tables)
    baseline = set(collect_rows(review.review_sample(spark, sample_dir)))
    assert set(collect_rows(review.review_sample(spark, reordered_dir))) == baseline
    assert (
        set(collect_rows(review.review_sample(spark, sample_dir, seed=1))) != baseline
    )


def test_sampling_is_uniform_within_groups(spark):
    df = spark.range(20_000).withColumn("group", floor(col("id") / 10))
    position_counts = Counter(
        row.id % 10
        for row in sample_per_group(df, "group", "id", size=2, seed=42).collect()
    )
    assert position_counts.total() == 4000 and all(
        abs(position_counts[position] - 400) < 75 for position in range(10)
    )
