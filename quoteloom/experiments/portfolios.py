"""Portfolio-level experiments: a momentum rotation backtest and minimum-variance allocation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.descent import iterate_lbfgs
from quoteloom.functions.numbers import floor_div, zero_if_null
from quoteloom.functions.times import period_start
from quoteloom.operators import series
from quoteloom.operators.correlation import collect_trading_days, normalize_returns
from quoteloom.operators.ordered import with_row_index
from quoteloom.operators.prices import daily_window
from quoteloom.runtime import materialize, materialize_with_metrics
from quoteloom.schemas import DOUBLE, STRING, columns
from quoteloom.sources.landed import empty_dataframe

_ALLOCATION_SCHEMA = columns(
    company=STRING, weight=DOUBLE, marginal_risk=DOUBLE, portfolio_variance=DOUBLE
)


def _build_trading_calendar(closes: DataFrame) -> DataFrame:
    """Return each trading day with a zero-based ``week`` index and an ``opens`` flag for the week's first trading day.

    With at most one row per calendar day, the data is small enough for an unpartitioned window and a broadcast.
    """
    week_start = period_start("utc_day", "week")
    week_index = F.dense_rank().over(Window.orderBy(week_start)) - 1
    is_first_day = ~week_start.eqNullSafe(
        F.lag(week_start).over(Window.orderBy("utc_day"))
    )
    return F.broadcast(
        materialize(
            closes.select("utc_day")
            .distinct()
            .withColumns({"week": week_index, "opens": is_first_day})
        )
    )


def _select_weekly_holdings(daily_prices: DataFrame, one_in: int) -> DataFrame:
    """Select the holdings for each ``week``, with their ``company``, ``weight`` and execution ``price``."""
    candidates = daily_prices.where("opens AND weakness IS NOT NULL").select(
        "week", "weakness", "company", "c"
    )
    position_counts = candidates.groupBy("week").agg(
        floor_div(F.count("*") + one_in - 1, one_in).alias("positions")
    )
    ranked = with_row_index(candidates, ["week"], ["weakness", "company"]).join(
        F.broadcast(position_counts), "week"
    )
    holdings = ranked.where("place < positions").withColumn(
        "weight", 1 / F.col("positions")
    )
    return materialize(
        holdings.select("week", "company", "weight", F.col("c").alias("price"))
    )


def _compute_weekly_equity_and_fees(
    holdings: DataFrame, gains: DataFrame, num_weeks: int, fee: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each week's equity before rebalancing and the fees paid, per unit of starting cash.

    Fees are linear in equity once the trade directions (buy or sell) are known, but those depend on earlier fees.
    This is solved by fixed-point iteration: aggregate the signed trades for all weeks at once using the latest equity
    estimates, and repeat until convergence. Each iteration resolves at least one more week, and in practice all weeks.
    """
    value_components = gains.select("week", "company", "gain").union(
        holdings.select("week", "company", "weight")
    )
    carried_forward = value_components.select(
        (F.col("week") + 1).alias("week"), "company", F.col("gain").alias("carried")
    )
    trades = carried_forward.unionByName(
        holdings.drop("price"), allowMissingColumns=True
    ).where(F.col("week") < num_weeks)
    totals = [zero_if_null(F.sum(name)).alias(name) for name in ("weight", "carried")]
    trades = materialize(trades.groupBy("week", "company").agg(*totals))

    growth = np.ones(num_weeks)
    while True:
        direction = F.signum(
            F.col("weight") * F.lit(growth)[F.col("week")] - F.col("carried")
        )
        sum_exprs = [
            F.sum(term)
            for term in (
                direction * F.col("weight"),
                direction * F.col("carried"),
                "carried",
            )
        ]
        weekly_sums = {
            week: values
            for week, *values in trades.groupBy("week").agg(*sum_exprs).collect()
        }
        equity, fees = [1.0], [0.0]
        for signed_target, signed_carried, total_carried in (
            weekly_sums.get(week, (0, 0, 0)) for week in range(num_weeks)
        ):
            equity.append(equity[-1] * (total_carried or 1) - fees[-1])
            fees.append(
                fee * abs(signed_target * equity[-1] - signed_carried * equity[-2])
            )
        previous_growth = growth
        growth = np.divide(equity[1:], equity[:-1])
        if np.allclose(previous_growth, growth, rtol=1e-12, atol=0, equal_nan=True):
            return np.array(equity[1:]), np.array(fees[1:])


def backtest_momentum_rotation(
    closes: DataFrame,
    initial_cash: float = 1e6,
    lookback_rows: int = 20,
    one_in: int = 10,
    fee: float = 0.001,
) -> DataFrame:
    """Backtest a weekly momentum rotation and return end-of-day ``positions``, ``total_cost`` and ``equity``.

    On each week's first trading day, symbols are ranked by their return over the last ``lookback_rows`` rows. The top
    ``1 / one_in`` of symbols, rounded up, are held at equal weights. ``fee`` is a fraction of the traded value and is
    paid from cash. Holdings are valued and traded at their latest close, even if it is stale.
    """
    calendar = _build_trading_calendar(closes)
    negated_momentum = -F.col("c") / F.lag("c", lookback_rows).over(daily_window())
    price_change = F.col("c") - F.lag("c").over(daily_window())
    daily_prices = closes.select(
        "company",
        "utc_day",
        "c",
        negated_momentum.alias("weakness"),
        price_change.alias("step"),
    )
    daily_prices = materialize(daily_prices.join(calendar, "utc_day"))
    holdings = _select_weekly_holdings(daily_prices, one_in)

    # The price change on a week's first trading day is attributed to the previous week's holdings.
    daily_holdings = daily_prices.withColumn(
        "week", F.col("week") - F.col("opens").cast("int")
    ).join(holdings, ["week", "company"])
    gain = F.col("weight") * F.col("step") / F.col("price")
    gains = materialize(
        daily_holdings.select("week", "company", "utc_day", "opens", gain.alias("gain"))
    )
    equity, fees = _compute_weekly_equity_and_fees(
        holdings, gains, calendar.where("opens").count(), fee
    )
    starting_equity, weekly_fees, cumulative_fees = (
        F.lit(initial_cash * values)[F.col("week")]
        for values in (equity, fees, fees.cumsum())
    )

    week_to_date_gain = zero_if_null(
        F.sum("gain").over(Window.partitionBy("week").orderBy("utc_day"))
    )
    return (
        calendar.join(
            gains.where("NOT opens")
            .groupBy("utc_day")
            .agg(F.sum("gain").alias("gain")),
            "utc_day",
            "left",
        )
        .join(holdings.groupBy("week").count(), "week", "left")
        .select(
            "utc_day",
            zero_if_null("count").alias("positions"),
            cumulative_fees.alias("total_cost"),
            (starting_equity * (1 + week_to_date_gain) - weekly_fees).alias("equity"),
        )
    )


def compute_minimum_variance_weights(
    returns: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Compute long-only portfolio weights whose variance is within a relative ``tolerance`` of the minimum.

    Off-diagonal covariances are shrunk by half to reduce noise. The covariance matrix is never built: the dual problem
    has one variable per day plus one for the budget constraint, and each symbol's weight is derived independently from
    those. Passes over the symbols continue until the duality gap guarantees the tolerance.
    """
    normalized_returns = normalize_returns(returns)
    calendar = collect_trading_days(normalized_returns)
    if not len(calendar):
        return empty_dataframe(returns.sparkSession, _ALLOCATION_SCHEMA)
    scale = normalized_returns.agg(F.sqrt(F.sum(F.pow("deviation", -2)))).first()[0]

    def compute_exposures(
        batch: pa.RecordBatch, dual: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's dual coefficients and its exposure (weight times deviation, up to a common factor)."""
        budget_coef = 1 / (batch["deviation"].to_numpy() * scale)
        coefficients = np.column_stack(
            [budget_coef, -series.to_calendar_matrix(batch, calendar)[0]]
        )
        return coefficients, np.maximum(coefficients @ dual, 0)

    def evaluate_negated_dual(dual: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_batch_gradient(batch: pa.RecordBatch) -> np.ndarray:
            coefficients, exposure = compute_exposures(batch, dual)
            return exposure @ coefficients

        data_gradient = series.sum_over_symbols(
            normalized_returns, compute_batch_gradient, dual.shape
        )
        return (data_gradient @ dual + dual[1:] @ dual[1:]) / 2 - dual[
            0
        ], data_gradient + np.append(-1, dual[1:])

    for dual, objective, gradient in iterate_lbfgs(
        evaluate_negated_dual, np.append(1.0, np.zeros(len(calendar)))
    ):
        data_gradient = gradient - np.append(-1, dual[1:])
        if (
            data_gradient @ dual + data_gradient[1:] @ data_gradient[1:]
        ) / 2 < -objective * (1 + tolerance) * data_gradient[0] ** 2:
            break

    def compute_weights(batch: pa.RecordBatch) -> dict:
        coefficients, exposure = compute_exposures(batch, dual)
        deviation = batch["deviation"].to_numpy()
        total_weight = data_gradient[0] * scale
        marginal_risk = (
            deviation
            * (coefficients[:, 1:] @ data_gradient[1:] + exposure)
            / (2 * total_weight)
        )
        return {
            "company": batch["company"],
            "weight": exposure / deviation / total_weight,
            "marginal_risk": marginal_risk,
        }

    weights = series.map_batches(
        normalized_returns, compute_weights, _ALLOCATION_SCHEMA[:-1]
    )
    weights, metrics = materialize_with_metrics(
        weights, variance=F.sum(F.col("weight") * F.col("marginal_risk"))
    )
    return weights.withColumn("portfolio_variance", F.lit(metrics["variance"]))
