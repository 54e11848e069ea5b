"""Check that sketch estimates match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quoteloom.analytics import sketches
from quoteloom.functions.times import utc_day
from quoteloom.plans import health
from tests.compare import physical_plan, collect_rows, to_pandas


def assert_quantiles(values, estimates: dict[float, float], rank_error: float) -> None:
    """Assert that each estimate is an input value ranked within ``rank_error * n + 1`` of its target rank."""
    sorted_values = np.sort(values)
    for quantile, estimate in estimates.items():
        ranks = np.flatnonzero(sorted_values == estimate) + 1
        assert (
            ranks.size
            and np.abs(ranks - quantile * len(sorted_values)).min()
            <= rank_error * len(sorted_values) + 1
        )
    assert list(estimates.values()) == sorted(estimates.values())


def collect_dated_bars(market) -> pd.DataFrame:
    return to_pandas(
        market["stored_bars"].withColumn("utc_day", utc_day("seconds_timestamp"))
    )


def test_delay_quantiles(market):
    delays = (
        to_pandas(
            market.trades.selectExpr("company", "received_ms - trade_ms AS delay")
        )
        .groupby("company")
        .delay
    )
    actual = collect_rows(health.approx_delay_quantiles(market.spark, market.data_dir))
    assert {
        company: trade_count for company, trade_count, *_ in actual
    } == delays.size().to_dict()
    for company, _, *estimates in actual:
        assert_quantiles(
            delays.get_group(company), dict(zip((0.5, 0.95, 0.99), estimates)), 0.002
        )


def test_delay_quantiles_preserve_int64_precision(spark):
    rows = [
        ("NANOS", 1666600000000, 1666600000000123457),
        ("BEYOND", 1666600000000, -(2**63)),
    ]
    quantiles_df = sketches.compute_latency_quantiles(
        spark.createDataFrame(rows, "company string, received_ms long, trade_ms long")
    )
    assert sorted(collect_rows(quantiles_df)) == [
        ("BEYOND", 1, None, None, None),
        ("NANOS", 1, *[-1666598333400123457] * 3),
    ]


def test_turnover_quantiles(market):
    bars_pdf = (
        collect_dated_bars(market)
        .query("price > 0 and volume > 0")
        .eval("turnover = price * volume")
    )
    turnover_by_period = {
        "all": bars_pdf.turnover,
        **{str(day): group.turnover for day, group in bars_pdf.groupby("utc_day")},
    }
    actual = collect_rows(
        health.approx_turnover_quantiles(market.spark, market.data_dir)
    )
    assert sorted(row[0] for row in actual) == sorted(turnover_by_period)
    for period, count, *estimates, max_turnover in actual:
        assert (count, max_turnover) == (
            len(turnover_by_period[period]),
            turnover_by_period[period].max(),
        )
        assert_quantiles(
            turnover_by_period[period], dict(zip((0.5, 0.9, 0.99), estimates)), 0.001
        )


def test_quantiles_stay_within_bounds_after_merging_sketches(spark):
    bars_df = spark.range(1, 400_001, numPartitions=16).selectExpr(
        "0L AS seconds_timestamp",
        "double(id * 7919 % 400000 + 1) AS price",
        "1D AS volume",
    )
    for _, _, *estimates, _ in collect_rows(
        sketches.compute_turnover_quantiles(bars_df)
    ):
        assert_quantiles(
            np.arange(1.0, 400_001), dict(zip((0.5, 0.9, 0.99), estimates)), 0.001
        )
    plan = physical_plan(sketches.compute_turnover_quantiles(bars_df))
    assert "Expand" not in plan and plan.count("partial_kll_merge_agg") == 2


def test_coverage(market):
    bars_pdf = collect_dated_bars(market)
    expected = {
        (period_type, period.start_time.date()): group
        for period_type, frequency in (("day", "D"), ("week", "W"), ("month", "M"))
        for period, group in bars_pdf.groupby(
            pd.to_datetime(bars_pdf.utc_day).dt.to_period(frequency)
        )
    }
    actual = collect_rows(health.approx_feed_coverage(market.spark, market.data_dir))
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for period_type, period_start, row_count, *estimates in actual:
        group = expected[period_type, period_start]
        exact_counts = group.company.nunique(), len(
            group.drop_duplicates(["company", "seconds_timestamp"])
        )
        assert row_count == len(group)
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(estimates, exact_counts)
        )


def test_coverage_is_invariant_to_duplicates_and_row_order(spark):
    def collect_estimates(df) -> list[tuple]:
        return sorted(
            collect_rows(
                sketches.estimate_coverage(
                    sketches.build_daily_coverage_sketches(df)
                ).drop("row_count")
            )
        )

    bars_df = spark.range(80_000, numPartitions=1).selectExpr(
        "string(id % 9000) AS company", "id AS seconds_timestamp"
    )
    baseline = collect_estimates(bars_df)
    assert all(
        abs(companies - 9_000) < 450 and abs(seconds - 80_000) < 4_000
        for *_, companies, seconds in baseline
    )
    assert collect_estimates(bars_df.union(bars_df).repartition(5)) == baseline
    assert collect_estimates(bars_df.sortWithinPartitions("company")) == baseline


def assert_heavy_hitters(bars_df) -> None:
    counts_pdf = to_pandas(
        bars_df.groupBy(
            utc_day("seconds_timestamp").alias("utc_day"), "company"
        ).count()
    )
    counts_pdf["total"] = counts_pdf.groupby("utc_day")["count"].transform("sum")
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.find_heavy_hitter_symbols(bars_df))
    }
    assert heavy_hitters
    for day, company, count, total in counts_pdf.itertuples(index=False):
        if (day, company) in heavy_hitters:
            estimate, day_rows = heavy_hitters[day, company]
            assert (
                count >= total / 200
                and abs(estimate - count) <= total / 500
                and day_rows == total
            )
        else:
            assert count < total / 100


def test_heavy_hitters(market):
    assert_heavy_hitters(market["stored_bars"])


def test_heavy_hitters_with_more_symbols_than_counters(spark):
    bucket = F.col("id") % 1000
    company = (
        F.when(bucket < 330, "third")
        .when(bucket < 340, "just in")
        .when(bucket < 344, "just out")
    )
    df = spark.range(200_000, numPartitions=8).withColumn("seconds_timestamp", F.lit(0))
    assert_heavy_hitters(
        df.withColumn(
            "company", company.otherwise((F.col("id") % 49_999).cast("string"))
        )
    )
