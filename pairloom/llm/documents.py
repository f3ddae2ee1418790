"""Input validation and deduplication shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json

from pairloom.operators.layout import repartition_if_small
from pairloom.sources.tables import require_columns


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the highest ``order_by`` value for each key.

    The duplicate check reads only the key column, so full rows are not shuffled when keys are already unique.
    """
    df = require_columns(df, [key, order_by]).where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    row = struct(*map(column, df.columns))
    return (
        df.groupBy(key)
        .agg(max_by(row, struct(order_by, to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, deduplicate by ID, and repartition small inputs across cores."""
    require_columns(
        documents, ["doc_id", "text", *extra_cols], "The table of documents"
    )
    selected = documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )
    return repartition_if_small(deduplicate_by_key(selected, "doc_id", "text"))


def filter_by_doc_ids(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` appears in ``doc_ids``, preserving all columns."""
    deduplicated = deduplicate_by_key(documents, "doc_id", "text")
    return deduplicated.join(doc_ids.select("doc_id"), "doc_id", "left_semi").select(
        *map(column, documents.columns)
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")
