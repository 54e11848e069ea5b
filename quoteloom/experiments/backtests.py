"""Backtests of trading rules and portfolio studies on historical data, excluding transaction costs.

``closes`` comes from ``operators.prices.closes`` and ``sentiments`` from ``operators.sentiment.latest_mention_counts``.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.analytics import mentions
from quoteloom.functions.numbers import is_non_constant
from quoteloom.operators import prices, sentiment, series
from quoteloom.operators.ordered import with_row_index
from quoteloom.operators.prices import MIN_RETURNS, daily_window
from quoteloom.runtime import materialize

# The fast average must exceed the slow one by this fraction, so rounding error cannot trigger a signal on flat prices.
_CROSSOVER_MARGIN = 1e-9
# Two regressors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12
_TRADE_SCHEMA = "struct<entry_day: date, entry_price: double, exit_day: date, exit_price: double, peak_price: double>"


def backtest_crossover(
    closes: DataFrame,
    fast_windows: tuple[int, ...] = (3, 5, 10),
    slow_windows: tuple[int, ...] = (20, 50, 100),
) -> DataFrame:
    """Backtest a moving average crossover for every combination of fast and slow window lengths.

    A symbol is held on each day after its fast average closed above its slow average. ``growth`` is the strategy's
    cumulative growth factor, and ``hold_growth`` is the buy-and-hold benchmark.
    """
    preceding_row_count = F.row_number().over(daily_window()) - 1
    moving_averages = {
        f"mean_{size}": F.when(
            preceding_row_count >= size,
            F.avg("c").over(daily_window().rowsBetween(-size, -1)),
        )
        for size in sorted({*fast_windows, *slow_windows})
    }

    def build_position(fast: int, slow: int) -> Column:
        fast_mean = F.col(f"mean_{fast}")
        slow_mean = F.col(f"mean_{slow}")
        is_held = F.coalesce(
            fast_mean - slow_mean > slow_mean * _CROSSOVER_MARGIN, F.lit(False)
        )
        is_entry = is_held & ~F.lag(is_held, 1, False).over(daily_window())
        param_cols = [F.lit(fast).alias("fast_rows"), F.lit(slow).alias("slow_rows")]
        return F.struct(*param_cols, is_held.alias("held"), is_entry.alias("entered"))

    return (
        prices.with_returns(closes)
        .withColumns(moving_averages)
        .withColumn(
            "positions",
            F.array(
                *[
                    build_position(*params)
                    for params in product(fast_windows, slow_windows)
                ]
            ),
        )
        .select("company", "utc_day", "c", "day_return", F.inline("positions"))
        .groupBy("company", "fast_rows", "slow_rows")
        .agg(
            F.count_if("held").alias("held_days"),
            F.count_if("entered").alias("entries"),
            F.product(
                F.when(F.col("held"), 1 + F.col("day_return")).otherwise(1.0)
            ).alias("growth"),
            (F.max_by("c", "utc_day") / F.min_by("c", "utc_day")).alias("hold_growth"),
        )
    )


def backtest_trailing_stop(
    closes: DataFrame, breakout_rows: int = 20, stop_ratio: float = 0.9
) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop and return one row per trade.

    Buy at a close above the previous ``breakout_rows`` closes, and sell at a close at or below ``stop_ratio`` times
    the peak. An open trade has no exit and is valued at the last close.
    """
    recent_high = F.max("c").over(daily_window().rowsBetween(-breakout_rows, -1))
    is_breakout = (F.row_number().over(daily_window()) > breakout_rows) & (
        F.col("c") > recent_high
    )
    null_trade = F.lit(None).cast(_TRADE_SCHEMA)

    def build_state(closed_trades: Column, open_trade: Column) -> Column:
        return F.struct(closed_trades.alias("closed"), open_trade.alias("held"))

    def update_state(state: Column, day: Column) -> Column:
        closed_trades = state["closed"]
        open_trade = state["held"]
        price = day["c"]
        new_trade = F.struct(
            day["utc_day"], price, F.lit(None), F.lit(None), price
        ).cast(_TRADE_SCHEMA)
        exited_trade = open_trade.withField("exit_day", day["utc_day"]).withField(
            "exit_price", price
        )
        return (
            F.when(
                open_trade.isNull(),
                build_state(closed_trades, F.when(day["breakout"], new_trade)),
            )
            .when(
                price <= stop_ratio * open_trade["peak_price"],
                build_state(F.concat(closed_trades, F.array(exited_trade)), null_trade),
            )
            .otherwise(
                build_state(
                    closed_trades,
                    open_trade.withField(
                        "peak_price", F.greatest(open_trade["peak_price"], price)
                    ),
                )
            )
        )

    def extract_trades(state: Column) -> Column:
        return F.array_compact(F.concat(state["closed"], F.array(state["held"])))

    trades = F.aggregate(
        "days",
        build_state(F.array().cast(f"array<{_TRADE_SCHEMA}>"), null_trade),
        update_state,
        extract_trades,
    )
    return (
        closes.withColumn("breakout", is_breakout)
        .groupBy("company")
        .agg(
            F.sort_array(F.collect_list(F.struct("utc_day", "c", "breakout"))).alias(
                "days"
            )
        )
        .withColumn("last_close", F.element_at("days", -1)["c"])
        .select("company", "last_close", F.inline(trades))
        .withColumn(
            "growth", F.coalesce("exit_price", "last_close") / F.col("entry_price")
        )
        .drop("last_close")
    )


def _with_previous_day_tone(returns: DataFrame, sentiments: DataFrame) -> DataFrame:
    lagged_tones = sentiment.daily_totals(sentiments).select(
        "company", F.date_add("utc_day", 1).alias("utc_day"), "tone"
    )
    return returns.join(lagged_tones, ["company", "utc_day"], "left")


def backtest_sentiment_quintiles(closes: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Compute the growth of daily quintile portfolios, ranked by the previous calendar day's tone, lowest first."""
    returns_with_tone = _with_previous_day_tone(
        prices.returns(closes), sentiments
    ).where(F.col("tone").isNotNull())
    returns_with_tone = materialize(
        returns_with_tone.select("utc_day", "company", "tone", "day_return")
    )
    daily_counts = (
        returns_with_tone.groupBy("utc_day")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= 5)
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("utc_day")
    return (
        with_row_index(returns_with_tone, ["utc_day"], ["tone", "company"])
        .join(F.broadcast(daily_counts), "utc_day")
        .groupBy("utc_day", F.expr("int(1 + 5 * place div size)").alias("quintile"))
        .agg(F.count("*").alias("companies"), F.avg("day_return").alias("mean_return"))
        .withColumn(
            "growth", F.product(1 + F.col("mean_return")).over(cumulative_window)
        )
    )


def run_spike_event_study(
    closes: DataFrame, sentiments: DataFrame, days_before: int = 5, days_after: int = 10
) -> DataFrame:
    """Compute the mean excess return over the market on the trading days around mention spikes, by spike tone.

    Offset 0 is the symbol's first trading day after the spike.
    """
    tone = F.col("tone")
    polarity = (
        F.when(tone > 0, "positive")
        .when(tone < 0, "negative")
        .otherwise("neutral")
        .alias("side")
    )
    events = mentions.detect_mention_spikes(sentiments).select(
        "company", F.unix_date("utc_day").alias("spike_day"), polarity
    )
    returns = prices.with_market_return(prices.with_returns(closes))
    excess_series = series.aggregate_series(
        returns.withColumn("excess", F.col("day_return") - F.col("market_return")),
        "excess",
    )
    cumulative_window = Window.partitionBy("side").orderBy("row_offset")
    return (
        events.join(excess_series, "company")
        .withColumn(
            "start", F.size(F.filter("days", lambda day: day <= F.col("spike_day")))
        )
        .where(F.col("start") < F.size("days"))
        .withColumn(
            "row_offset", F.explode(F.sequence(F.lit(-days_before), F.lit(days_after)))
        )
        .withColumn("excess", F.get("values", F.col("start") + F.col("row_offset")))
        .where(F.col("excess").isNotNull())
        .groupBy("side", "row_offset")
        .agg(F.count("*").alias("events"), F.avg("excess").alias("mean_excess"))
        .withColumn("cumulative_excess", F.sum("mean_excess").over(cumulative_window))
    )


def fit_sentiment_regression(closes: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each symbol's return on the previous day's tone and its previous return.

    With two regressors the coefficients have a closed form in the covariances, so one window fits all symbols. The
    fit is null when there is no unique solution, because a regressor is constant or the two are collinear.
    """
    tone = F.col("tone")
    last_return = F.col("last_return")
    target = F.col("day_return")
    lagged_returns = prices.returns(closes).withColumn(
        "last_return", F.lag(target).over(daily_window())
    )
    examples = _with_previous_day_tone(
        lagged_returns.where(last_return.isNotNull()), sentiments
    ).fillna({"tone": 0.0})

    def cov(x: Column, y: Column) -> Column:
        return F.covar_pop(x, y).over(Window.partitionBy("company"))

    variance_product = cov(tone, tone) * cov(last_return, last_return)
    determinant = variance_product - cov(tone, last_return) ** 2
    divisor = F.when(
        determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant
    )
    weights = {
        "tone_weight": (
            cov(tone, target) * cov(last_return, last_return)
            - cov(last_return, target) * cov(tone, last_return)
        )
        / divisor,
        "return_weight": (
            cov(last_return, target) * cov(tone, tone)
            - cov(tone, target) * cov(tone, last_return)
        )
        / divisor,
    }
    uncentered_residual = (
        target - F.col("tone_weight") * tone - F.col("return_weight") * last_return
    )
    fit_stats = {
        "intercept": F.avg(uncentered_residual),
        **{name: F.max(name) for name in weights},
        "rmse": F.stddev_pop(uncentered_residual),
    }
    regressors_vary = is_non_constant(tone) & is_non_constant(last_return)
    return (
        examples.withColumns(weights)
        .groupBy("company")
        .agg(
            F.count("*").alias("examples"),
            *[
                F.when(regressors_vary, value).alias(name)
                for name, value in fit_stats.items()
            ],
        )
        .where(F.col("examples") >= MIN_RETURNS)
    )
