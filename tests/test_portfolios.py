"""Test backtests, orders and portfolios against a daily simulation, worked examples and the full covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from quoteloom.experiments import portfolios
from quoteloom.plans import studies
from tests.compare import assert_rows, to_pandas
from tests.samples import (
    make_bar_rows,
    midnight_epoch,
    make_sentiment_rows,
    october_date,
    make_price_rows,
)


def simulate_portfolio(closes: pd.DataFrame, num_quantiles: int, fee_rate: float):
    closes = closes.sort_values(["company", "utc_day"])
    closes["strength"] = closes.c / closes.groupby("company").c.shift(20)
    cash, total_fees, shares, last_close, week = 1e6, 0.0, {}, {}, None
    for day, day_df in closes.groupby("utc_day"):
        last_close |= dict(zip(day_df.company, day_df.c))
        if week != (week := day.isocalendar()[:2]):
            equity = cash + sum(
                quantity * last_close[company] for company, quantity in shares.items()
            )
            ranked = day_df.dropna(subset="strength").sort_values(
                ["strength", "company"], ascending=[False, True]
            )
            selected = list(ranked.company)[: math.ceil(len(ranked) / num_quantiles)]
            target_shares = {
                company: equity / len(selected) / last_close[company]
                for company in selected
            }
            for company in shares.keys() | target_shares.keys():
                trade_value = (
                    target_shares.get(company, 0) - shares.get(company, 0)
                ) * last_close[company]
                cash = cash - trade_value - fee_rate * abs(trade_value)
                total_fees = total_fees + fee_rate * abs(trade_value)
            shares = target_shares
        yield day, len(shares), total_fees, cash + sum(
            quantity * last_close[company] for company, quantity in shares.items()
        )


@pytest.mark.parametrize(("one_in", "fee"), [(10, 0.001), (2, 0.05)])
def test_momentum_rotation_matches_daily_simulation(market, one_in, fee):
    equity_curve = portfolios.backtest_momentum_rotation(
        market.closes, one_in=one_in, fee=fee
    )
    assert_rows(equity_curve, simulate_portfolio(to_pandas(market.closes), one_in, fee))


def test_rebalance_without_candidates_liquidates_at_last_close(ask):
    prices = make_price_rows({"A": [10.0] * 24 + [20.0], "NEW": [None] * 30 + [1.0]})
    equity_curve = ask(
        studies.portfolio_rebalance_backtest, raw_daily_prices=prices
    ).where("utc_day >= '2022-10-23'")
    assert_rows(
        equity_curve,
        [
            (october_date(23), 0, 0.0, 1e6),
            (october_date(24), 1, 1000.0, 999_000.0),
            (october_date(25), 1, 1000.0, 1_999_000.0),
            (october_date(31), 0, 3000.0, 1_997_000.0),
        ],
    )


def test_portfolio_minimizes_variance_under_long_only_constraint(market):
    returns = to_pandas(market.returns).pivot(
        index="utc_day", columns="company", values="day_return"
    )
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    scaled = (
        ((returns - returns.mean()) / np.sqrt(returns.count())).fillna(0).to_numpy()
    )
    covariance = (scaled.T @ scaled + np.diag((scaled**2).sum(axis=0))) / 2
    raw_weights = np.zeros(len(covariance))
    for i in np.tile(np.arange(len(raw_weights)), 300):
        raw_weights[i] = max(
            0, raw_weights[i] + (1 - covariance[i] @ raw_weights) / covariance[i, i]
        )

    portfolio = to_pandas(
        studies.minimum_variance_portfolio(market.spark, market.data_dir)
    ).sort_values("company")
    assert list(portfolio.company) == list(returns) and portfolio.weight.min() >= 0
    assert portfolio.weight.sum() == pytest.approx(1, abs=1e-12)
    assert portfolio.marginal_risk.to_numpy() == pytest.approx(
        covariance @ portfolio.weight, rel=1e-9, abs=0
    )
    assert portfolio.portfolio_variance.to_numpy() == pytest.approx(
        portfolio.weight @ portfolio.marginal_risk, rel=1e-9, abs=0
    )
    assert portfolio.portfolio_variance.iloc[0] <= 1.0001 / raw_weights.sum()


def test_orders_fill_during_market_hours_up_to_order_quantity(ask):
    market_open = midnight_epoch(2) + 48_600
    market_close = midnight_epoch(2) + 72_000
    bars = make_bar_rows(
        *[
            ("FULL", market_open - 1, 99, 5000),
            ("FULL", market_open, 7, 9.9),
            ("FULL", market_open, 10, 7509),
        ],
        *[("FULL", market_open + 5, 20, 9000), ("FULL", market_open + 9, 30, 9000)],
        *[
            ("THIN", market_open, 3, -50),
            ("THIN", market_close - 1, 4, 25),
            ("THIN", market_close, 5, 9000),
        ],
    )
    mention_counts = {
        "FULL": (2, 1),
        "THIN": (None, 1),
        "UNTRADED": (1, 0),
        "NEUTRAL": (1, 1),
    }
    sentiments = [
        (company, midnight_epoch(day), 3, *counts)
        for company, counts in mention_counts.items()
        for day in (1, 2)
    ]
    assert_rows(
        ask(
            studies.order_fill_replay,
            stored_bars=bars,
            stored_sentiments=make_sentiment_rows(*sentiments),
        ),
        [
            ("FULL", october_date(2), "buy", 1000, 7.0, 12.5, market_open + 5),
            ("THIN", october_date(2), "sell", 2, 3.0, 4.0, market_close - 1),
            ("UNTRADED", october_date(2), "buy", 0, None, None, None),
        ],
    )
