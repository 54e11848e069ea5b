from __future__ import annotations

import hashlib
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import queries
from quoteloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.llm.texts import (
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
)


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if normalise_whitespace(other_text) == normalise_whitespace(text)
        ]
        canonical_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(
            group_ids
        ), doc_id == canonical_id, hashlib.sha256(
            normalise_whitespace(text).encode()
        ).digest()


ROWS = (
    make_edge_case_documents()[:-1]
    + [(100 + n, "a frequent\ttext") for n in range(30)]
    + [(99, " a frequent text")]
)


@pytest.mark.parametrize("counters", [1, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_detection(tight, counters):
    assert_rows(
        find_exact_duplicates(make_documents_df(tight, ROWS), counters),
        brute_force_dedup(ROWS),
    )


@pytest.mark.parametrize("counters", [1, 4096])
def test_keeps_one_row_per_distinct_text(tight, counters):
    rows = [*ROWS, make_edge_case_documents()[-1]]
    expected = {row for row, result in zip(rows, brute_force_dedup(rows)) if result[3]}
    assert_rows(
        collect_ids_and_texts(
            drop_exact_duplicates(make_documents_df(tight, rows), counters)
        ),
        expected,
    )


def test_sketch_is_bounded_and_finds_all_frequent_digests(spark):
    id_col = F.col("id")
    digest = (
        F.when(id_col % 3 == 0, -1).when(id_col % 4 == 0, -2).otherwise(id_col % 700)
    )
    digests_df = spark.range(6000).select(
        digest.alias("digest"), (id_col % 11 * 128).alias("block")
    )
    exact_counts = Counter(row[0] for row in collect_rows(digests_df))
    sketch = dict(collect_rows(find_frequent_digests(digests_df, 9)))
    assert len(sketch) <= 9
    assert all(
        count - 6000 / 10 <= sketch.get(key, 0) <= count
        for key, count in exact_counts.items()
    )


def test_heavy_hitter_duplicates_are_removed_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        drop_exact_duplicates(queries.read_documents(spark, sample_dir))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_rows(
            queries.exact_dedup(spark, sample_dir),
            connection.sql(queries.EXACT_DEDUP_SQL).fetchall(),
        )


def test_handles_empty_input(spark):
    assert collect_rows(find_exact_duplicates(make_documents_df(spark, []))) == []
    assert (
        collect_ids_and_texts(drop_exact_duplicates(make_documents_df(spark, []))) == []
    )
