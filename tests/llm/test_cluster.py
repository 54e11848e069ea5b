from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quoteloom.llm.cluster import (
    MAX_BROADCAST_ROWS,
    SKEW_THRESHOLD_ROWS,
    salted_lookup_join,
)
from tests.compare import assert_rows, collect_rows


@pytest.mark.parametrize(
    ("broadcast_rows", "divided"), [(0, set()), (1, {"hot"}), (10, {"hot", "warm"})]
)
def test_salts_only_most_skewed_keys_given_precomputed_counts(
    spark, broadcast_rows, divided
):
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_ROWS.key, 8)
    session.conf.set(MAX_BROADCAST_ROWS.key, broadcast_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = ["hot"] * 200 + ["warm"] * 60 + ["cold"] * 8 + ["unknown", None]
    values = {"hot": 1, "warm": 2, "cold": 3, "unused": 4}
    skewed_df = session.createDataFrame(
        [(key, index) for index, key in enumerate(keys)], "key string, place long"
    )
    lookup_df = session.createDataFrame(list(values.items()), "key string, value long")

    joined_df = salted_lookup_join(
        skewed_df, lookup_df, "key", ["place"], counts=skewed_df.groupBy("key").count()
    )
    actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert_rows(
        [row[:3] for row in actual],
        [(key, index, values.get(key)) for index, key in enumerate(keys)],
    )
    assert {
        key for key in set(keys) if len({row[3] for row in actual if row[0] == key}) > 1
    } == divided
