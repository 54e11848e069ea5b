"""Exact deduplication with separate handling of heavy hitters, using only DataFrame functions.

A Misra-Gries summary identifies candidate frequent digests. These are verified with an exact count and their surviving
IDs are broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled, and the summary
guarantees that none of them accounts for more than ``1 / (num_counters + 1)`` of the rows.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null and empty
texts are equal. The smallest ``doc_id`` is kept; a null ID is kept only if the group has no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.cluster import materialize_to_parquet
from quoteloom.llm.corpus import (
    WHITESPACE_PATTERN,
    restore_source_columns,
    select_texts,
    with_source_columns,
)
from quoteloom.runtime import evaluate_once

MISRA_GRIES_COUNTERS = 4096
_MERGE_WIDTHS = (256, 1)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the whitespace-normalised text. The pattern skips single spaces, the most common case."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(
                text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
            ),
            256,
        )
    )


def _merge_summaries(summaries: DataFrame, num_counters: int) -> DataFrame:
    """Run a Misra-Gries merge per ``block``: sum the counts, then subtract the count at rank ``num_counters + 1``."""
    rank_window = Window.partitionBy("block").orderBy(F.desc("count"))
    top_counts = summaries.groupBy("block", "digest").agg(F.sum("count").alias("count"))
    top_counts = top_counts.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= num_counters + 1
    )
    decrement = F.max(
        F.when(F.col("rank") > num_counters, F.col("count")).otherwise(0)
    ).over(Window.partitionBy("block"))
    return top_counts.select(
        "block", "digest", (F.col("count") - decrement).alias("count")
    ).where("count > 0")


def find_frequent_digests(
    digests: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return a Misra-Gries summary of at most ``num_counters`` digests, each with a lower-bound ``count``.

    Each ``block`` is summarised and the summaries are merged in a tree (Agarwal et al., "Mergeable Summaries").
    The result includes every digest that occurs in more than ``1 / (num_counters + 1)`` of the rows.
    """
    summary = _merge_summaries(
        digests.select("block", "digest", F.lit(1).alias("count")), num_counters
    )
    for width in _MERGE_WIDTHS:
        summary = _merge_summaries(
            summary.withColumn("block", F.col("block") % width), num_counters
        )
    return summary.drop("block")


def _winners(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _compute_digests_and_hot_key_survivors(
    docs: DataFrame, num_counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return all digests and the verified hot-key survivors (at most ``num_counters`` rows, with a broadcast hint)."""
    digests = select_texts(docs).select(
        "doc_id", text_digest(F.col("text")).alias("digest")
    )
    digests = materialize_to_parquet(
        digests.withColumn("block", F.spark_partition_id()), "digests"
    )
    candidates = digests.join(
        F.broadcast(find_frequent_digests(digests, num_counters)), "digest", "left_semi"
    )
    return digests, F.broadcast(
        materialize_to_parquet(
            _winners(candidates).where("group_size > 1"), "heavy-digests"
        )
    )


def find_exact_duplicates(
    docs: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its group's surviving ID), ``group_size``, ``kept`` and ``digest``.

    Every occurrence of a repeated row counts towards ``group_size``, and all occurrences get the same result.
    """
    digests, hot_key_survivors = _compute_digests_and_hot_key_survivors(
        docs, num_counters
    )
    infrequent_digests = digests.join(hot_key_survivors, "digest", "left_anti")
    resolved_df = digests.join(hot_key_survivors, "digest").unionByName(
        infrequent_digests.join(_winners(infrequent_digests), "digest")
    )
    is_survivor = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_survivor.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Keep one row per distinct text, with all its columns. Hot-key duplicates are dropped before the shuffle."""
    _, hot_key_survivors = _compute_digests_and_hot_key_survivors(docs, num_counters)
    df = with_source_columns(docs)
    df = evaluate_once(df, df.columns, digest=text_digest(F.col("text"))).join(
        hot_key_survivors, "digest", "left"
    )
    df = df.where(
        F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    rank = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    )
    return restore_source_columns(df.withColumn("rank", rank).where("rank = 1"), docs)
