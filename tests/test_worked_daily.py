"""Check daily price reports and backtests against hand-computed results: ties, nulls and exact thresholds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quoteloom.plans import daily, health, studies
from tests.compare import assert_rows
from tests.samples import (
    midnight_epoch,
    make_sentiment_rows,
    with_sequential_ids,
    october_date,
    make_price_rows,
)


def candles(*rows: tuple) -> list[tuple]:
    """Build raw candle rows from ``(company, day, c, o, l, h, v)`` tuples, assigning row IDs in input order."""
    return with_sequential_ids(
        (company, midnight_epoch(day), *measures) for company, day, *measures in rows
    )


def test_period_candles_start_weeks_on_monday_and_preserve_null_open(ask):
    prices = candles(
        ("A", 2, 5, None, 4, 6, None),
        ("A", 3, 99, 99, 99, 99, 99),
        ("A", 3, 7, 6, None, 9, 10),
        ("A", 4, 8, 7, 3, None, 20),
        ("A", 5, 0, 1, 1, 50, 1),
    )
    full_period_candle = (october_date(1), None, 9.0, 3.0, 8.0, 30.0, 3)
    assert_rows(
        ask(daily.period_candles, raw_daily_prices=prices),
        [
            ("A", "week", dt.date(2022, 9, 26), None, 6.0, 4.0, 5.0, None, 1),
            ("A", "week", october_date(3), 6.0, 9.0, 3.0, 8.0, 30.0, 2),
            ("A", "month", *full_period_candle),
            ("A", "quarter", *full_period_candle),
        ],
    )


def test_price_bands_require_20_rows_and_yearly_range_spans_364_days(ask):
    prices = make_price_rows(
        {"A": [0.1] * 20 + [20.1], "B": [9.0, *[None] * 362, 5.0, 4.0]}
    )
    bands_df = ask(daily.rolling_price_bands, raw_daily_prices=prices).where(
        F.col("utc_day") >= october_date(19)
    )
    stddev = math.sqrt(20)
    assert_rows(
        bands_df,
        [
            ("A", october_date(19), 0.1, None, None, None, None, 0.1, 0.1),
            ("A", october_date(20), 0.1, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1),
            (
                "A",
                october_date(21),
                20.1,
                1.1,
                stddev,
                1.1 + 2 * stddev,
                1.1 - 2 * stddev,
                20.1,
                0.1,
            ),
            ("B", october_date(364), 5.0, None, None, None, None, 9.0, 5.0),
            ("B", october_date(365), 4.0, None, None, None, None, 5.0, 4.0),
        ],
    )


def test_momentum_applies_ema_smoothing_factors_and_rsi_starts_on_row_15(ask):
    prices = make_price_rows(
        {"JUMP": [100.0, 451.0], "FLAT": [5.0] * 15, "SEESAW": [10.0, 12.0] * 8}
    )
    momentum_df = ask(daily.smoothed_momentum, raw_daily_prices=prices)
    assert_rows(
        momentum_df.where("company = 'JUMP'").drop("company"),
        [
            (october_date(1), 100.0, 100.0, 0.0, 0.0, None),
            (october_date(2), 154.0, 126.0, 28.0, 5.6, None),
        ],
    )
    assert_rows(
        momentum_df.where("rsi_14 IS NOT NULL").select("company", "utc_day", "rsi_14"),
        [
            ("FLAT", october_date(15), 50.0),
            ("SEESAW", october_date(15), 50.0),
            ("SEESAW", october_date(16), 100 * 15 / 28),
        ],
    )


def test_drawdown_uses_earliest_peak_and_trough_on_ties(ask):
    prices = make_price_rows(
        {
            "TIED": [8.0, 8.0, 4.0, 8.0, 4.0],
            "SUNK": [4.0, 8.0, 2.0, 7.9],
            "UP": [1.0, 1.0, 2.0],
        }
    )
    assert_rows(
        ask(daily.max_drawdown, raw_daily_prices=prices),
        [
            ("TIED", 0.5, october_date(1), october_date(3), october_date(4)),
            ("SUNK", 0.75, october_date(2), october_date(3), None),
            ("UP", 0.0, None, None, None),
        ],
    )


def test_split_detection_at_tolerance_boundaries(ask):
    opens_and_closes = [
        (1, 210),
        (100, 285),
        (100, 211),
        (100, 1100),
        (100, 100),
        (None, 50),
    ]
    days = enumerate(opens_and_closes, 1)
    prices = candles(
        *(("A", day, c, o, 1, 1, 10 if day > 1 else None) for day, (o, c) in days)
    )
    assert_rows(
        ask(daily.split_adjusted_prices, raw_daily_prices=prices).drop("company"),
        [
            (october_date(1), 1, 6.0, 35.0, None),
            (october_date(2), 2, 3.0, 95.0, 30.0),
            (october_date(3), 3, 1.0, 211.0, 10.0),
            (october_date(4), 1, 1.0, 1100.0, 10.0),
            (october_date(5), 1, 1.0, 100.0, 10.0),
            (october_date(6), 1, 1.0, 50.0, 10.0),
        ],
    )


def test_top_movers_break_ties_by_code_point_and_limit_to_ten(ask):
    prices = make_price_rows(
        {
            **{company: [1.0, 2.0] for company in "aBCDEFGHIJK"},
            "FLAT": [3.0, 3.0],
            "DOWN": [4.0, 1.0],
        }
    )
    rankings_df = ask(daily.daily_top_movers, raw_daily_prices=prices).where(
        F.col("utc_day") == october_date(2)
    )
    assert_rows(
        rankings_df.drop("utc_day"),
        [
            *(
                ("gainers", rank, company, 1.0)
                for rank, company in enumerate("BCDEFGHIJK", 1)
            ),
            ("losers", 1, "DOWN", -0.75),
            ("active", 1, "FLAT", 3000.0),
            *(
                ("active", rank, company, 2000.0)
                for rank, company in enumerate("BCDEFGHIJ", 2)
            ),
        ],
    )


def test_market_breadth_with_even_and_odd_symbol_counts(ask):
    prices = make_price_rows(
        {
            "A": [1.0, 2.0, 1.0],
            "B": [2.0, 3.0, 1.5],
            "C": [1.0, 1.0, 1.25],
            "D": [2.0, 1.0],
        }
    )
    assert_rows(
        ask(daily.market_breadth_index, raw_daily_prices=prices),
        [
            (october_date(2), 2, 1, 1, 0.25, 0.25, 1, 125.0),
            (october_date(3), 1, 2, 0, -0.25, -0.5, 0, 93.75),
        ],
    )


def test_beta_requires_30_returns_and_handles_zero_variance(ask):
    prices = make_price_rows(
        {
            "SWING": [1.0, 2.0] * 15 + [1.0],
            "FLAT": [1.0] * 31,
            "SHORT": [None] * 40 + [1.0, 2.0] * 15,
        }
    )
    expected = [("SWING", 30, 2.0, 0.0, 1.0), ("FLAT", 30, 0.0, 0.0, None)]
    assert_rows(ask(daily.market_beta, raw_daily_prices=prices), expected)


def test_value_at_risk_tail_size_increases_after_40_returns(ask):
    declining_closes = [16.0, 8.0, 6.0]
    risk_df = ask(
        daily.value_at_risk,
        raw_daily_prices=make_price_rows(
            {"N40": declining_closes + [6.0] * 38, "N41": declining_closes + [6.0] * 39}
        ),
    )
    assert_rows(
        risk_df,
        [
            ("N40", 40, 0.25, 0.375, math.sqrt(252 * (0.3125 - 0.5625 / 40) / 39)),
            ("N41", 41, 0.0, 0.25, math.sqrt(252 * (0.3125 - 0.5625 / 41) / 40)),
        ],
    )


def test_crossover_position_starts_on_row_after_signal(ask):
    prices = make_price_rows({"A": [0.1] * 20 + [0.2, 0.3, 0.15]})
    backtest_df = (
        ask(studies.crossover_backtest, raw_daily_prices=prices)
        .where("fast_rows = 3")
        .drop("company", "fast_rows")
    )
    assert_rows(
        backtest_df,
        [(20, 2, 1, 0.75, 1.5), (50, 0, 0, 1.0, 1.5), (100, 0, 0, 1.0, 1.5)],
    )


def test_breakout_threshold_is_exclusive_and_stop_is_inclusive(ask):
    prices = make_price_rows(
        {
            "A": [10.0] * 21 + [16.0, 20.0, 18.01, 18.0, 20.0, 25.0, 24.0],
            "YOUNG": [1.0] * 19 + [2.0],
        }
    )
    assert_rows(
        ask(studies.trailing_stop_trades, raw_daily_prices=prices),
        [
            ("A", october_date(22), 16.0, october_date(25), 18.0, 20.0, 1.125),
            ("A", october_date(27), 25.0, None, None, 25.0, 0.96),
        ],
    )


def test_sentiment_quintiles_handle_ties_and_skip_days_with_too_few_symbols(ask):
    prices = make_price_rows(
        {
            company: [10.0, close, close]
            for company, close in zip("ABCDEFG", (11, 12, 13, 14, 15, 16, 17))
        }
    )
    positive_mentions = {"A": 9, "B": 5, "C": 5, "D": 5, "E": 1, "F": 0}
    sentiments = [
        (company, midnight_epoch(1), 10, count, 0)
        for company, count in positive_mentions.items()
    ] + [("G", midnight_epoch(1), 0, 0, 0)]
    sentiments += [(company, midnight_epoch(2), 10, 1, 0) for company in "ABCD"]
    assert_rows(
        ask(
            studies.sentiment_quintile_returns,
            raw_daily_prices=prices,
            stored_sentiments=make_sentiment_rows(*sentiments),
        ),
        [
            (october_date(2), quintile, company_count, mean_return, 1 + mean_return)
            for quintile, company_count, mean_return in (
                (1, 2, 0.55),
                (2, 1, 0.2),
                (3, 1, 0.3),
                (4, 1, 0.4),
                (5, 1, 0.1),
            )
        ],
    )


def test_event_starts_on_first_close_after_mention_spike(ask):
    prices = make_price_rows(
        {"A": [4.0, 8.0, None, 4.0], "B": [1.0, 1.0, None, 1.0], "GONE": [1.0]},
        first_day=14,
    )
    sentiments = make_sentiment_rows(
        ("B", midnight_epoch(1), 1, 0, 0),
        ("A", midnight_epoch(15), 20, 3, 3),
        ("GONE", midnight_epoch(15), 20, 9, 0),
    )
    assert_rows(
        ask(
            studies.mention_event_study,
            raw_daily_prices=prices,
            stored_sentiments=sentiments,
        ),
        [("neutral", -1, 1, 0.5, 0.5), ("neutral", 0, 1, -0.25, 0.25)],
    )


def test_price_audit_counts_row_in_every_matching_category(ask):
    prices = candles(
        ("A", 1, 2, 2, 2, 2, 0),
        ("A", 1, 0, 2, 1, 3, None),
        ("A", 2, 2, 4, 1, None, 1),
        ("A", 3, 2, 2, 1, 3, -1),
        ("a", 1, 2, 2, 3, 1, 1),
    )
    assert_rows(
        ask(
            health.raw_price_audit,
            raw_daily_prices=prices,
            tracked_symbols=[("A",), ("NEW",)],
        ),
        [
            ("A", True, 4, 1, 2, 2, 1, 1),
            ("a", False, 1, 0, 0, 0, 1, 0),
            ("NEW", True, 0, 0, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("closed_day", [3, 4])
def test_gaps_count_trading_days_only(ask, closed_day):
    market_closes = [None if day == closed_day else 1.0 for day in range(1, 9)]
    prices = make_price_rows(
        {
            "UNTRACKED": market_closes,
            "A": [1.0, None, None, None, None, 1.0],
            "LATE": [None] * 7 + [1.0],
        }
    )
    assert_rows(
        ask(
            health.price_history_gaps,
            raw_daily_prices=prices,
            tracked_symbols=[("A",), ("LATE",), ("NONE",)],
        ),
        [
            ("A", october_date(2), october_date(5), 3, False),
            ("A", october_date(7), october_date(8), 2, True),
        ],
    )
