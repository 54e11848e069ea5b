"""Helpers for running at scale: materialized intermediate tables, size-bounded groups and skew-aware joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.runtime import Limit, scratch_path

MAX_BROADCAST_ROWS = Limit("spark.quoteloom.llm.broadcastRows", 100_000)
SKEW_THRESHOLD_ROWS = Limit("spark.quoteloom.llm.crowdRows", 1024)
GROUP_BYTES = Limit("spark.quoteloom.llm.groupBytes", 4 * 1024 * 1024)

_SALT_BUCKETS = 4096
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the table is compressed, can be counted from its footers and supports column pruning. The
    upstream shuffle files are never needed again, so shuffle cleanup is enabled for this write only.
    """
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def group_count(total: int | None, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, -(-(total or 0) // group_size))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket ID in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def has_skewed_key(df: DataFrame, key: str) -> bool:
    """Return whether any value of ``key`` occurs in more than ``SKEW_THRESHOLD_ROWS`` rows."""
    return (
        not df.groupBy(key)
        .count()
        .where(F.col("count") > SKEW_THRESHOLD_ROWS.of(df.sparkSession))
        .isEmpty()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_columns: list[str]
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to a narrow, materialized ``lookup_df`` with one row per ``key``.

    Uses a broadcast join if the lookup table's row count allows it, and a salted join otherwise.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup_join(df, lookup_df, key, salt_columns)


def _with_salt_counts(df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Add ``salts``, the number of salt buckets for the row's key, at about ``SKEW_THRESHOLD_ROWS`` rows each.

    Only the ``MAX_BROADCAST_ROWS`` most frequent keys are salted, which bounds the broadcast size at any scale. Any
    less frequent key has too small a share of the rows to cause a straggler task.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(key).alias("key_hash")
    skew_threshold = SKEW_THRESHOLD_ROWS.of(spark)
    hot_keys = (
        counts.where(F.col("count") > skew_threshold)
        .groupBy(key_hash)
        .agg(
            F.least(
                F.ceil(F.max("count") / skew_threshold), F.lit(_SALT_BUCKETS)
            ).alias("salts")
        )
        .orderBy(F.desc("salts"), "key_hash")
        .limit(MAX_BROADCAST_ROWS.of(spark))
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(hot_keys), "key_hash", "left")
        .drop("key_hash")
        .fillna(1, "salts")
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: list[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join on ``key`` and a salt hashed from ``salt_columns``, replicating lookup rows only to the salts in use.

    Finding those salts takes three shuffles. To avoid them, pass ``counts``, a materialized table with the row
    ``count`` per key. Only hot keys are then salted, and lookup rows for other keys are not replicated.
    """
    if counts is None:
        salted_df = df.withColumn("salt", hash_bucket(_SALT_BUCKETS, *salt_columns))
        replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    else:
        row_salt = hash_bucket(F.col("salts"), *salt_columns)
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        salted_df = (
            _with_salt_counts(df, counts, key)
            .withColumn("salt", row_salt)
            .drop("salts")
        )
        replicated_df = (
            _with_salt_counts(lookup_df, counts, key)
            .withColumn("salt", exploded_salt)
            .drop("salts")
        )
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")
