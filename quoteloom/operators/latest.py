"""Deduplication of records repeated by retries, reruns and redeliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: list[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_col`` per key, nulls included, along with ``extra_aggs``.

    Rows that tie on ``order_col`` must be exact duplicates. This uses an aggregate rather than a window so that
    partial aggregation removes duplicates before the shuffle, even for heavily skewed keys.
    """
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*latest_values, *extra_aggs)


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ID. Rows sharing an ID are exact duplicates, so payloads are neither hashed nor compared."""
    is_first = F.lag(id_col).over(Window.partitionBy(id_col).orderBy(id_col)).isNull()
    return df.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")
