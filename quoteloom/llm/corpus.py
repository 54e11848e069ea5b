"""Helpers for selecting operator inputs from a document table and applying operator results to its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Join key that identifies a row even when IDs are null or duplicated. Rows with the same key are duplicates.
KEY_COLUMNS = ["key_id", "key_text"]
KEY_FIELDS = "key_id long, key_text long"


def source_column(df: DataFrame, name: str) -> str:
    """Return the alias that :func:`with_source_columns` gives the first column called ``name``."""
    if name not in df.columns:
        raise ValueError(f"Expected a column named {name} among {df.columns}.")
    return f"source_{df.columns.index(name)}"


def _source_columns(df: DataFrame) -> list[str]:
    return [f"source_{position}" for position in range(len(df.columns))]


def with_source_columns(docs: DataFrame) -> DataFrame:
    """Alias columns by position to avoid collisions, then add ``doc_id``, a non-null ``text`` and ``KEY_COLUMNS``."""
    doc_id = F.col(source_column(docs, "doc_id")).cast("long")
    text = F.coalesce(F.col(source_column(docs, "text")).cast("string"), F.lit(""))
    return docs.toDF(*_source_columns(docs)).withColumns(
        {
            "doc_id": doc_id,
            "text": text,
            "key_id": F.coalesce(doc_id, F.lit(-(2**63))),
            "key_text": F.xxhash64(text),
        }
    )


def restore_source_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of ``docs`` on a DataFrame derived from ``with_source_columns(docs)``."""
    return df.select(*_source_columns(docs)).toDF(*docs.columns)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``KEY_COLUMNS`` and a non-null ``text``."""
    return with_source_columns(docs).select("doc_id", *KEY_COLUMNS, "text")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, but cast the text to bytes so that even malformed UTF-8 reaches Python unchanged."""
    return select_texts(docs).withColumn("text", F.col("text").cast("binary"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents with no match in ``excluded_df`` on ``KEY_COLUMNS``."""
    return restore_source_columns(
        with_source_columns(docs).join(
            excluded_df.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti"
        ),
        docs,
    )


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def sample_per_label(
    labels: DataFrame, label_column: str, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` IDs by hash for each ``label``, 0 and 1. The result is small enough to broadcast.

    Rows with a null ID or any other label are dropped. If an ID has conflicting labels, 1 takes precedence.
    """
    doc_id, label = (
        F.col(source_column(labels, name)).try_cast("long")
        for name in ("doc_id", label_column)
    )
    valid_df = labels.toDF(*_source_columns(labels)).where(
        doc_id.isNotNull() & label.isin(0, 1)
    )
    valid_df = valid_df.groupBy(doc_id.alias("doc_id")).agg(F.max(label).alias("label"))
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    negatives, positives = (
        valid_df.where(F.col("label") == value).orderBy(*sort_keys).limit(max_per_label)
        for value in (0, 1)
    )
    return negatives.unionByName(positives)
