"""Check one-second bar reports against hand-computed results: ties, nulls, day boundaries and exact thresholds."""

from __future__ import annotations

import math

from quoteloom.plans import health, intraday
from tests.compare import assert_rows
from tests.samples import (
    make_bar_rows,
    midnight_epoch,
    make_sentiment_rows,
    october_date,
    make_price_rows,
)

DAY_START_SECONDS = midnight_epoch(20)


def test_candles_order_bars_by_timestamp_then_int64_row_id(ask):
    bars = [
        (2**63 - 1, "A", DAY_START_SECONDS, 3.0, 1.0, 0),
        (2**63 - 2, "A", DAY_START_SECONDS, 2.0, 1.0, 0),
        (-(2**63), "A", DAY_START_SECONDS + 1, 1.0, 2.0, 0),
        (7, "A", DAY_START_SECONDS + 60, 9.0, 0.0, 0),
        (8, "A", DAY_START_SECONDS + 61, None, 5.0, 0),
    ]
    full_period_candle = (DAY_START_SECONDS, 2.0, 9.0, 1.0, 9.0, 4.0, 1.75, 4)
    assert_rows(
        ask(intraday.intraday_candles, stored_bars=bars).drop("company"),
        [
            (60, DAY_START_SECONDS, 2.0, 3.0, 1.0, 1.0, 4.0, 1.75, 3),
            (60, DAY_START_SECONDS + 60, 9.0, 9.0, 9.0, 9.0, 0.0, None, 1),
            (300, *full_period_candle),
            (3600, *full_period_candle),
        ],
    )


def test_daily_vwap_resets_at_midnight_but_rolling_vwap_does_not(ask):
    bars = make_bar_rows(
        ("A", DAY_START_SECONDS - 1, 10, 1),
        ("A", DAY_START_SECONDS, 7, 0),
        ("A", DAY_START_SECONDS + 298, 20, 1),
        ("A", DAY_START_SECONDS + 299, 50, 2),
    )
    assert_rows(
        ask(intraday.running_vwap, stored_bars=bars).drop("company"),
        [
            (DAY_START_SECONDS - 1, 10.0, 1.0, 10.0, 10.0),
            (DAY_START_SECONDS, 7.0, 0.0, None, 10.0),
            (DAY_START_SECONDS + 298, 20.0, 1.0, 20.0, 15.0),
            (DAY_START_SECONDS + 299, 50.0, 3.0, 40.0, 40.0),
        ],
    )


def test_minute_grid_does_not_forward_fill_across_midnight(ask):
    bars = make_bar_rows(
        ("A", DAY_START_SECONDS - 240, 1, 1),
        ("A", DAY_START_SECONDS - 240, 2, 1),
        ("A", DAY_START_SECONDS - 61, 3, 4),
        ("A", DAY_START_SECONDS + 60, 4, 5),
    )
    assert_rows(
        ask(intraday.minute_grid_fill, stored_bars=bars).drop("company"),
        [
            (DAY_START_SECONDS - 240, 2.0, 2.0, 0),
            (DAY_START_SECONDS - 180, 2.0, 0.0, 1),
            (DAY_START_SECONDS - 120, 3.0, 4.0, 0),
            (DAY_START_SECONDS + 60, 4.0, 5.0, 0),
        ],
    )


def test_volatility_skips_empty_buckets_and_overnight_returns(ask):
    prices = {-1: 99, 0: 50, 299: 1, 300: math.exp(3), 9000: math.exp(-1)}
    bars = make_bar_rows(
        *(
            ("A", DAY_START_SECONDS + offset, price, 1)
            for offset, price in prices.items()
        )
    )
    assert_rows(
        ask(intraday.realized_volatility, stored_bars=bars),
        [("A", october_date(19), 0, None, None), ("A", october_date(20), 2, 5.0, 4.0)],
    )


def test_volume_profile_includes_null_prices_and_excludes_zero_volume(ask):
    bars = make_bar_rows(
        ("A", DAY_START_SECONDS - 1, None, 4),
        ("A", DAY_START_SECONDS + 1799, 1, 1),
        ("A", DAY_START_SECONDS + 1800, 1, 0),
        ("A", midnight_epoch(21), 1, 3),
    )
    assert_rows(
        ask(intraday.intraday_volume_profile, stored_bars=bars),
        [("A", 0, 4.0, 2, 0.5, 0.5), ("A", 47, 4.0, 1, 0.5, 1.0)],
    )


def test_volume_candle_closes_at_exact_volume_threshold(ask):
    volumes = [9999.999, 0.0004, 0.001, 25_000, 1]
    bars = make_bar_rows(
        *(
            ("A", DAY_START_SECONDS - 1 + i, 1 + i, volume)
            for i, volume in enumerate(volumes)
        )
    )
    assert_rows(
        ask(intraday.volume_clock_candles, stored_bars=bars).drop("company"),
        [
            (
                0,
                DAY_START_SECONDS - 1,
                DAY_START_SECONDS + 1,
                1.0,
                3.0,
                1.0,
                3.0,
                10_000.0,
                2,
            ),
            (
                1,
                DAY_START_SECONDS + 2,
                DAY_START_SECONDS + 2,
                4.0,
                4.0,
                4.0,
                4.0,
                25_000.0,
                1,
            ),
            (
                3,
                DAY_START_SECONDS + 3,
                DAY_START_SECONDS + 3,
                5.0,
                5.0,
                5.0,
                5.0,
                1.0,
                1,
            ),
        ],
    )


def test_reconciliation_handles_unmatched_rows_and_null_price_bound(ask):
    prices = [
        (0, "A", DAY_START_SECONDS, 10.0, 10.0, 8.0, None, 0.0),
        (1, "B", DAY_START_SECONDS, 5.0, 5.0, 5.0, 5.0, 7.0),
        (2, "B", midnight_epoch(21), 5.0, 5.0, 5.0, 5.0, 7.0),
    ]
    bars = make_bar_rows(
        ("A", DAY_START_SECONDS, 8, 1),
        ("A", DAY_START_SECONDS + 9, 7.9, 1),
        ("A", DAY_START_SECONDS + 9, 20, 1),
        ("C", DAY_START_SECONDS, 3, 2),
    )
    assert_rows(
        ask(
            health.bars_candle_reconciliation, raw_daily_prices=prices, stored_bars=bars
        ),
        [
            ("A", october_date(20), "both", 20.0, 3.0, 10.0, 0.0, 2.0, None, 1),
            (
                "B",
                october_date(20),
                "candle_only",
                None,
                None,
                5.0,
                7.0,
                None,
                None,
                None,
            ),
            (
                "C",
                october_date(20),
                "bars_only",
                3.0,
                2.0,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_reconciliation_counts_each_price_once_with_many_distinct_prices(ask):
    prices = [(0, "A", DAY_START_SECONDS, 100.0, 100.0, 11.0, 180.0, 400.0)]
    bars = make_bar_rows(
        *[("A", DAY_START_SECONDS + price, price, 1) for price in range(1, 201)]
    )
    assert_rows(
        ask(
            health.bars_candle_reconciliation, raw_daily_prices=prices, stored_bars=bars
        ),
        [("A", october_date(20), "both", 200.0, 200.0, 100.0, 400.0, 2.0, 0.5, 30)],
    )


def test_snapshot_uses_exclusive_24_hour_lookback_from_latest_mention(ask):
    snapshot_df = ask(
        health.symbol_snapshot,
        tracked_symbols=[("A",), ("NEW",)],
        raw_daily_prices=make_price_rows({"A": [4.0, 5.0, 0.0]}),
        stored_bars=make_bar_rows(
            ("A", DAY_START_SECONDS, 1, 1),
            ("A", DAY_START_SECONDS, 2, 1),
            ("A", DAY_START_SECONDS - 1, 3, 1),
            ("A", DAY_START_SECONDS + 1, None, 1),
        ),
        stored_sentiments=make_sentiment_rows(
            ("A", DAY_START_SECONDS, 100, 0, 0),
            ("A", DAY_START_SECONDS + 1, 7, 0, 0),
            ("X", midnight_epoch(21), 1, 0, 0),
        ),
    )
    assert_rows(
        snapshot_df,
        [
            (
                "A",
                october_date(2),
                5.0,
                DAY_START_SECONDS,
                2.0,
                DAY_START_SECONDS + 1,
                7,
            ),
            ("NEW", None, None, None, None, None, 0),
        ],
    )


def test_store_row_counts_report_rows_and_distinct_keys_separately(ask):
    counts_df = ask(
        health.store_row_counts,
        stored_bars=make_bar_rows(
            ("A", DAY_START_SECONDS, 1, 1),
            ("A", DAY_START_SECONDS, None, 1),
            ("A", DAY_START_SECONDS + 1, 1, 1),
            ("a", DAY_START_SECONDS, 1, 1),
        ),
        stored_sentiments=make_sentiment_rows(
            ("A", DAY_START_SECONDS - 1, None, None, None)
        ),
    )
    assert_rows(
        counts_df,
        [
            ("stored_bars", october_date(20), 4, 3, 2, 1),
            ("stored_sentiments", october_date(19), 1, 1, 1, 0),
        ],
    )
