"""Test operators that split large groups into blocks against sequential reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from quoteloom import schemas
from quoteloom.analytics.reactions import asof_join_sentiment
from quoteloom.operators import ordered
from quoteloom.operators.flushes import replay_flushes
from quoteloom.operators.ordered import preceding_max, preceding_sum, preceding_value
from quoteloom.runtime import BLOCK_ROWS
from quoteloom.schemas import LONG, STRING, columns
from quoteloom.sources.landed import create_dataframe
from quoteloom.sources.symbols import Symbols
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.samples import make_message, trades

SCHEMA = columns(key=STRING, second=LONG, row_id=LONG, value=LONG)
ORDER = ["second", "row_id"]


def session_with_block_size(spark, block_rows: int):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, block_rows)
    return session


@pytest.mark.parametrize("block_rows", [1, 4, 40, 10_000])
def test_window_calculations_match_sequential_reference(spark, block_rows):
    rng = Random(block_rows)
    keys = rng.choices(["busy", "quiet", '"\\𝒵'], [10, 2, 1], k=300)
    rows = [
        (key, rng.choice([-5, 0, 0, n]), n, rng.choice([None, n % 17 - 8]))
        for n, key in enumerate(keys)
    ]
    expected_preceding, expected_neighbours = [], []
    for key in set(keys):
        group = sorted(row for row in rows if row[0] == key)
        padded = [None, None, *(row[3] for row in group), None, None]
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            expected_preceding.append(
                (
                    *row,
                    *(
                        (sum(preceding), max(preceding), preceding[-1])
                        if preceding
                        else [None] * 3
                    ),
                )
            )
            expected_neighbours.append(
                (*row, padded[index : index + 2] + padded[index + 3 : index + 5])
            )

    df = create_dataframe(
        session_with_block_size(spark, block_rows), rows, SCHEMA
    ).repartition(3)
    aggregates = {
        "total": preceding_sum("value"),
        "peak": preceding_max("value"),
        "last": preceding_value("value"),
    }
    assert (ordered.find_block_boundaries(df, ["key"], ORDER) is None) == (
        block_rows > len(rows)
    )
    assert_rows(
        ordered.with_preceding(df, ["key"], ORDER, **aggregates), expected_preceding
    )
    assert_rows(
        ordered.with_neighbours(df, ["key"], ORDER, "value", reach=2),
        expected_neighbours,
    )


def _block_sizes(spark) -> Counter:
    """Count rows per (key, block) in a skewed dataset where a third of 150,000 rows share a key and timestamp."""
    df = session_with_block_size(spark, 1_000).range(150_000)
    df = df.selectExpr(
        "string(if(id % 3 = 0, -1, id % 5000)) AS key", "0L AS second", "id AS row_id"
    )
    boundaries = ordered.find_block_boundaries(df, ["key"], ORDER)
    return Counter(collect_rows(boundaries.with_block(df).select("key", ordered.BLOCK)))


def test_splits_only_skewed_group_into_balanced_blocks(spark):
    sizes = _block_sizes(spark)
    assert {key for key, block in sizes if block != ordered.UNCUT} == {"-1"}
    assert max(sizes.values()) < 2_500


def test_block_size_grows_to_respect_boundary_limit(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 10)
    assert 2 <= sum(key == "-1" for key, _ in _block_sizes(spark)) <= 11


def test_row_index_is_correct_near_boundary_limit(spark):
    df = (
        session_with_block_size(spark, 2).range(39_000).selectExpr("'one' AS key", "id")
    )
    assert (
        ordered.with_row_index(df, ["key"], ["id"]).where("place = id").count()
        == 39_000
    )


@pytest.mark.parametrize("block_rows", [1, 9, 60, 10_000])
def test_flush_replay_matches_sequential_reference(spark, block_rows):
    rng = Random(block_rows)
    message_rows = []
    expected = []
    for connection, steps_ms in enumerate(
        [[0, 300, 1_000], [-40_000, 0, 7_000, 30_000, 29_999], [45_000], [1]]
    ):
        now_ms = last_flush_ms = flush_count = 0
        flush_assignments = []
        for index in range(200):
            now_ms += rng.choice(steps_ms) if index else 0
            sequence = len(message_rows)
            payload = (
                trades(("AAA", 1, sequence * 1000, 1), ("AAA", 2, sequence * 1000, 1))
                if index % 4
                else None
            )
            message_rows.append(make_message(sequence, now_ms, payload, connection))
            flush_assignments += [(flush_count, sequence)] if payload else []
            if now_ms - last_flush_ms >= 30_000:
                last_flush_ms, flush_count = now_ms, flush_count + 1
        expected += [
            (connection, flush_id, "AAA", second, 2.0, 2.0, flush_id < flush_count)
            for flush_id, second in flush_assignments
        ]

    session = session_with_block_size(spark, block_rows)
    messages = create_dataframe(
        session, message_rows + message_rows[::7], schemas.MESSAGES
    ).repartition(3)
    assert_rows(replay_flushes(messages, Symbols.of(session, ["AAA"])), expected)


def test_asof_join_distributes_skewed_timestamp_across_partitions(spark):
    session = session_with_block_size(spark, 500)
    session.conf.set("spark.sql.adaptive.enabled", False)
    bars = session.range(30_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, string(id), 'HOT') AS company",
        "7200L AS seconds_timestamp",
        "1D AS price",
    )
    sentiment_rows = [
        (second, "HOT", second, 1.0, second, 1, 1, 0.5, -0.5) for second in range(4_000)
    ]
    joined = asof_join_sentiment(
        bars, create_dataframe(session, sentiment_rows, schemas.STORED_SENTIMENTS)
    )
    mentions, partition_ids = zip(
        *collect_rows(joined.selectExpr("mention", "spark_partition_id()"))
    )
    assert Counter(mentions) == {3_600: 20_000, None: 10_000}
    assert max(Counter(partition_ids).values()) < 30_000 / 3


def test_symbol_list_is_broadcast_only_below_size_limit(spark, cramped):
    for session, is_broadcast in ((spark, True), (cramped, False)):
        df = session.range(90).selectExpr("id", "string(id % 3) AS company")
        symbols = Symbols.of(session, "1")
        assert ("BroadcastHashJoin" in physical_plan(symbols.keep(df))) == is_broadcast
        assert (symbols.keep(df).count(), symbols.drop(df).count()) == (30, 60)
