"""Backtests and model fitting on stored historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.analytics import indicators
from quoteloom.experiments import (
    anomalies,
    backtests,
    clusters,
    forecasts,
    garch,
    orders,
    pairs,
    portfolios,
    walk_forward,
)
from quoteloom.operators import prices
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs
from quoteloom.runtime import scratch_path


def _adjust_for_splits(closes: DataFrame) -> DataFrame:
    """Return split-adjusted closes and volumes, so a split does not create false profits for short positions."""
    adjusted_df = indicators.adjust_for_splits(closes)
    return adjusted_df.select(
        "company",
        "utc_day",
        F.col("adjusted_c").alias("c"),
        F.col("adjusted_v").alias("v"),
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a grid of moving-average crossover strategies against buy-and-hold for each symbol."""
    return backtests.backtest_crossover(Inputs(spark, data_dir).closes)


_BY_RULE = "PARTITION BY company, fast_rows, slow_rows ORDER BY utc_day"

CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.CLOSE_CTES},
signals AS (
    SELECT *, avg(c) OVER ({_BY_RULE} ROWS fast_rows - 1 PRECEDING) AS fast,
           avg(c) OVER ({_BY_RULE} ROWS slow_rows - 1 PRECEDING) AS slow,
           day_index >= slow_rows AND fast - slow > slow * 1e-9 AS signal
    FROM (SELECT *, unnest([20, 50, 100]) AS slow_rows FROM (SELECT *, unnest([3, 5, 10]) AS fast_rows FROM closes))
)
SELECT company, fast_rows, slow_rows, count(*) FILTER (held) AS held_days,
       count(*) FILTER (held AND NOT was_held) AS entries, product(if(held, 1 + day_return, 1)) AS growth,
       arg_max(c, utc_day) / arg_min(c, utc_day) AS hold_growth
FROM (SELECT *, lag(signal, 1, false) OVER ({_BY_RULE}) AS held, lag(signal, 2, false) OVER ({_BY_RULE}) AS was_held
      FROM signals)
GROUP BY ALL
"""


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trades under a breakout strategy with a trailing stop."""
    return backtests.backtest_trailing_stop(Inputs(spark, data_dir).closes)


TRAILING_STOP_TRADES_SQL = f"""
WITH RECURSIVE {sql.CLOSE_CTES},
marked AS MATERIALIZED (
    SELECT *, day_index > 20 AND c > max(c) OVER ({sql.DAILY_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS breakout
    FROM closes
),
walk AS (
    SELECT company, day_index, utc_day, c, NULL::DATE AS entry_day, c AS peak, false AS holding
    FROM marked WHERE day_index = 1
    UNION ALL
    SELECT m.company, m.day_index, m.utc_day, m.c,
           CASE WHEN holding THEN entry_day WHEN breakout THEN m.utc_day END,
           if(holding, greatest(peak, m.c), m.c), if(holding, m.c > 0.9e0 * peak, breakout)
    FROM walk w JOIN marked m ON m.company = w.company AND m.day_index = w.day_index + 1
)
SELECT company, entry_day, arg_min(c, utc_day) AS entry_price, max(utc_day) FILTER (NOT holding) AS exit_day,
       max(c) FILTER (NOT holding) AS exit_price, max(c) AS peak_price, arg_max(c, utc_day) / entry_price AS growth
FROM walk WHERE entry_day IS NOT NULL GROUP BY company, entry_day
"""


def sentiment_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns of quintile portfolios ranked by the previous day's sentiment."""
    inputs = Inputs(spark, data_dir)
    return backtests.backtest_sentiment_quintiles(inputs.closes, inputs.sentiments)


SENTIMENT_QUINTILE_RETURNS_SQL = f"""
WITH {sql.CLOSE_CTES}, {sql.MENTION_CTES},
placed AS (
    SELECT r.utc_day, day_return, count(*) OVER (PARTITION BY r.utc_day) AS n,
           row_number() OVER (PARTITION BY r.utc_day ORDER BY tone, r.company) - 1 AS i
    FROM day_returns r JOIN mention_days m ON m.company = r.company AND m.utc_day = r.utc_day - 1 AND mention > 0
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY utc_day) AS growth
FROM (SELECT utc_day, (1 + 5 * i // n)::INT AS quintile, count(*) AS companies, avg(day_return) AS mean_return
      FROM placed WHERE n >= 5 GROUP BY ALL)
"""


def mention_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean market-adjusted returns around mention spikes, grouped by sentiment polarity."""
    inputs = Inputs(spark, data_dir)
    return backtests.run_spike_event_study(inputs.closes, inputs.sentiments)


MENTION_EVENT_STUDY_SQL = f"""
WITH {sql.CLOSE_CTES}, {sql.MENTION_CTES},
spike_events AS (
    SELECT s.company, s.utc_day, min(day_index) AS start,
           CASE WHEN tone > 0 THEN 'positive' WHEN tone < 0 THEN 'negative' ELSE 'neutral' END AS side
    FROM spikes s JOIN closes k ON k.company = s.company AND k.utc_day > s.utc_day GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY side ORDER BY row_offset) AS cumulative_excess
FROM (SELECT side, (day_index - start)::INT AS row_offset, count(*) AS events,
             avg(day_return - market_return) AS mean_excess
      FROM spike_events JOIN day_returns USING (company) WHERE day_index - start BETWEEN -5 AND 10 GROUP BY ALL)
"""


def sentiment_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's return on the previous day's sentiment and its lagged return."""
    inputs = Inputs(spark, data_dir)
    return backtests.fit_sentiment_regression(inputs.closes, inputs.sentiments)


def pairs_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select correlated pairs with a mean-reverting spread and backtest them out of sample."""
    return pairs.backtest(_adjust_for_splits(Inputs(spark, data_dir).closes))


def archive_pairs_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest pairs trading on the stored symbols plus additional listings from the imported archive.

    The two sources may conflict, so only the stored data is used for symbols present in both.
    """
    inputs = Inputs(spark, data_dir)
    stored_symbols_df = inputs.closes.select("company").distinct().hint("merge")
    archive_only_df = prices.closes(inputs["imported_daily_prices"]).join(
        stored_symbols_df, "company", "left_anti"
    )
    return pairs.backtest(
        _adjust_for_splits(inputs.closes.unionByName(archive_only_df))
    )


def portfolio_rebalance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equity curve of a weekly momentum rotation strategy, net of transaction costs."""
    return portfolios.backtest_momentum_rotation(Inputs(spark, data_dir).closes)


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only portfolio weights over all symbols that minimize daily return variance."""
    return portfolios.compute_minimum_variance_weights(Inputs(spark, data_dir).returns)


def order_fill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate fill quantities and prices against stored bars for orders based on the previous day's sentiment."""
    inputs = Inputs(spark, data_dir)
    return orders.replay_orders(
        orders.generate_sentiment_orders(inputs.sentiments), inputs.bars
    )


ORDER_FILL_REPLAY_SQL = f"""
WITH {sql.MENTION_CTES}, {sql.BARS_CTE},
orders AS (
    SELECT company, utc_day + 1 AS utc_day, if(tone > 0, 'buy', 'sell') AS side FROM mention_days m
    WHERE tone <> 0 AND m.utc_day + 1 IN (SELECT utc_day FROM bars)
),
met AS (
    SELECT *, greatest(floor(volume / 10), 0) AS offer,
           sum(offer) OVER (PARTITION BY company, utc_day ORDER BY seconds_timestamp, row_id) AS offered,
           least(offered, 1000) - least(offered - offer, 1000) AS shares
    FROM bars WHERE seconds_timestamp - epoch(utc_day) BETWEEN 48600 AND 71999
)
SELECT company, utc_day, side, coalesce(sum(shares), 0)::BIGINT AS filled, {sql.FIRST_PRICE} AS arrival_price,
       sum(shares * price) / nullif(sum(shares), 0) AS fill_price,
       max(seconds_timestamp) FILTER (shares > 0) AS last_fill_second
FROM orders LEFT JOIN met USING (company, utc_day) GROUP BY ALL
"""


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each symbol closes higher on each day of the holdout set."""
    inputs = Inputs(spark, data_dir)
    return forecasts.next_day_direction(
        inputs.closes, inputs.sentiments, scratch_path(spark, "model")
    ).predictions


def next_day_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volume on each day of the holdout set."""
    inputs = Inputs(spark, data_dir)
    return forecasts.next_day_volume(
        inputs.closes, inputs.sentiments, scratch_path(spark, "model")
    ).predictions


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-day volatility."""
    return garch.fit(Inputs(spark, data_dir).returns)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into six clusters by price level, turnover and volatility."""
    return clusters.cluster_symbols(Inputs(spark, data_dir).closes)


def daily_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per symbol and day to detect social media hype or data quality issues."""
    inputs = Inputs(spark, data_dir)
    return anomalies.score_daily_anomalies(
        inputs["raw_daily_prices"], inputs.sentiments, inputs.bars
    )


def walk_forward_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price and sentiment models out of sample, with monthly walk-forward retraining and tuning."""
    inputs = Inputs(spark, data_dir)
    return walk_forward.search(_adjust_for_splits(inputs.closes), inputs.sentiments)
