"""Tests for scratch paths, concurrent actions and performance-critical physical plans."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from quoteloom import runtime
from quoteloom.plans import daily, health, intraday, loads, social, stages
from quoteloom.sources.landed import read_responses
from tests.compare import check_query, physical_plan
from tests.samples import october_date


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    first_path, second_path = (runtime.scratch_path(session, "work") for _ in range(2))
    assert first_path != second_path and first_path.startswith(f"{tmp_path}/quoteloom-")


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_path(session, "work")


def test_run_concurrently_propagates_exceptions(spark):
    assert runtime.run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_date_filter_is_pushed_down_to_file_scan(spark, sample_dir):
    plan = physical_plan(
        read_responses(
            spark, str(sample_dir / "candle_responses.parquet"), start=october_date(20)
        )
    )
    assert "PushedFilters: [IsNotNull(ds), GreaterThanOrEqual(ds,2022-10-20)]" in plan


def test_daily_diffs_deduplicate_before_shuffle_and_share_one_window(spark, sample_dir):
    plan = physical_plan(stages.daily_diffs(spark, sample_dir))
    assert (
        "partial_max_by" in plan
        and plan.count("Window ") == 1
        and plan.count("Exchange ") == 2
    )


def test_close_price_reports_prune_unused_columns(spark, sample_dir):
    plan = physical_plan(daily.value_at_risk(spark, sample_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,company:string,day_timestamp:bigint,c:double>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [daily.daily_top_movers, daily.correlated_peers, social.trending_symbols]
)
def test_rankings_apply_top_n_limit_before_shuffle(spark, sample_dir, query):
    lines = physical_plan(query(spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize(
    "query",
    [
        intraday.intraday_candles,
        intraday.minute_grid_fill,
        intraday.realized_volatility,
        intraday.volume_clock_candles,
        stages.second_last_price,
        health.symbol_snapshot,
        health.bars_candle_reconciliation,
        loads.trade_bars_flush_replay,
    ],
)
def test_bar_and_trade_queries_avoid_sort_aggregate(spark, sample_dir, query):
    assert "SortAggregate" not in physical_plan(query(spark, sample_dir))


def test_messages_are_deduplicated_by_sequence_number_not_payload(spark, sample_dir):
    lines = physical_plan(stages.second_volume(spark, sample_dir)).splitlines()
    assert not [
        line
        for line in lines
        if "payload" in line and ("Exchange" in line or "Aggregate" in line)
    ]


def test_check_query_inspects_materialized_plans(spark, sample_dir):
    def hidden_cross_join(session, _):
        return runtime.materialize(
            session.range(2).crossJoin(session.range(2).toDF("other"))
        )

    with pytest.raises(AssertionError, match="NestedLoop|Cartesian"):
        check_query(hidden_cross_join, spark, sample_dir)
