from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from quoteloom.llm import cluster, secret_scan


@pytest.fixture(scope="session")
def tight(spark) -> SparkSession:
    """Create a low-limit session in which a few dozen documents produce many shards, skewed keys and salted joins."""
    session = spark.newSession()
    limits = {
        cluster.MAX_BROADCAST_ROWS: 0,
        cluster.SKEW_THRESHOLD_ROWS: 8,
        cluster.GROUP_BYTES: 20_000,
        secret_scan.SHARD_DOCUMENTS: 4,
    }
    for limit, value in limits.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(sample_dir / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
