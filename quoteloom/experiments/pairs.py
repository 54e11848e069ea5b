"""Pairs trading: find symbol pairs with a mean-reverting price spread and trade that spread out of sample.

Both sides of every join here grow with the number of symbols, and Spark underestimates their size. The joins therefore
use sort-merge hints so that price history is never broadcast.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.analytics.peers import STRONG_CORRELATION_THRESHOLD
from quoteloom.experiments.features import prepare_time_holdout
from quoteloom.functions.numbers import zero_if_null
from quoteloom.operators import prices, series
from quoteloom.operators.correlation import Tile, map_tiles, normalize_returns
from quoteloom.operators.likely_pairs import (
    assign_candidate_blocks,
    find_strong_pair_indices,
)
from quoteloom.runtime import materialize

PAIR_KEY = ["company_a", "company_b"]

# MacKinnon's 5% critical value of the Engle-Granger test for two series with a constant.
REVERSION_CRITICAL_T = -3.34
# A log spread with a smaller standard deviation is rounding noise between two listings of the same prices.
_MIN_SPREAD = 1e-9
_PAIRS_PER_BATCH = 1024
_FIT_COLUMNS = ("hedge_ratio", "spread_mean", "spread_deviation", "pull", "reversion_t")


def _engle_granger(
    a: np.ndarray, b: np.ndarray, overlap_mask: np.ndarray
) -> np.ndarray:
    """Regress each row of log prices ``a`` on the same row of ``b`` and return the ``_FIT_COLUMNS`` statistics.

    Only days in ``overlap_mask`` are used. ``pull`` (the mean-reversion coefficient) and its t-statistic come from the
    Dickey-Fuller regression of the spread's first difference on its lagged level.
    """

    def regress(
        y: np.ndarray, x: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        x, y = (
            (values - values.mean(axis=1, where=mask, keepdims=True)) * mask
            for values in (x, y)
        )
        xx = (x * x).sum(axis=1)
        xy = (x * y).sum(axis=1)
        yy = (y * y).sum(axis=1)
        return xy / xx, xy * np.sqrt((mask.sum(axis=1) - 2) / (xx * yy - xy * xy))

    with np.errstate(divide="ignore", invalid="ignore"):
        hedge_ratio, _ = regress(a, b, overlap_mask)
        spread = a - hedge_ratio[:, None] * b
        lag_indices = np.maximum.accumulate(
            np.where(overlap_mask, np.arange(overlap_mask.shape[1]), -1), axis=1
        )[:, :-1]
        lagged_spread = np.take_along_axis(spread, lag_indices, axis=1)
        reversion_stats = regress(
            spread[:, 1:] - lagged_spread,
            lagged_spread,
            overlap_mask[:, 1:] & (lag_indices >= 0),
        )
        return np.stack(
            [
                hedge_ratio,
                spread.mean(axis=1, where=overlap_mask),
                spread.std(axis=1, where=overlap_mask),
                *reversion_stats,
            ]
        )


def _find_cointegrated_pairs_in_tile(tile: Tile) -> pa.Table:
    """Test strongly correlated pairs in the tile that holds their series, so only cointegrated pairs are emitted."""
    left_indices, right_indices = find_strong_pair_indices(
        tile, STRONG_CORRELATION_THRESHOLD
    )
    sides = [
        pa.RecordBatch.from_struct_array(side["log_closes"])
        for side in (tile.left, tile.right)
    ]
    calendar = np.union1d(*(side["days"].flatten().unique() for side in sides))
    left, right = (series.to_calendar_matrix(side, calendar) for side in sides)
    log_closes, valid_mask = (np.vstack(matrices) for matrices in zip(left, right))
    pairs = tile.pairs(left_indices, right_indices).drop_columns("shared_days")
    left_is_a = pairs["company_a"].to_numpy() == tile.left["company"].take(
        left_indices
    ).to_numpy(zero_copy_only=False)
    leg_indices = np.where(
        left_is_a,
        [left_indices, right_indices + len(tile.left)],
        [right_indices + len(tile.left), left_indices],
    )
    batches = np.array_split(
        leg_indices, len(left_indices) // _PAIRS_PER_BATCH + 1, axis=1
    )
    fit_stats = dict(
        zip(
            _FIT_COLUMNS,
            np.hstack(
                [
                    _engle_granger(
                        log_closes[a], log_closes[b], valid_mask[a] & valid_mask[b]
                    )
                    for a, b in batches
                ]
            ),
        )
    )
    is_cointegrated = (fit_stats["reversion_t"] < REVERSION_CRITICAL_T) & (
        fit_stats["spread_deviation"] > _MIN_SPREAD
    )
    return pa.table(
        {**dict(zip(pairs.column_names, pairs.columns)), **fit_stats}
    ).filter(is_cointegrated)


def _gather_log_closes(closes: DataFrame) -> DataFrame:
    """Aggregate the log closing prices of each ``company`` into a ``log_closes`` struct of days and values."""
    log_closes = series.aggregate_series(
        closes.withColumn("log_close", F.log("c")), "log_close"
    )
    return log_closes.select("company", F.struct("days", "values").alias("log_closes"))


def find_cointegrated_pairs(closes: DataFrame) -> DataFrame:
    """Return strongly correlated pairs whose log spread passes the Engle-Granger test, with their fit statistics."""
    blocked_series = assign_candidate_blocks(
        normalize_returns(prices.returns(closes)), STRONG_CORRELATION_THRESHOLD
    ).join(_gather_log_closes(closes).hint("merge"), "company")
    stats_schema = ", ".join(
        f"{name} double" for name in ("correlation", *_FIT_COLUMNS)
    )
    return map_tiles(
        blocked_series,
        _find_cointegrated_pairs_in_tile,
        f"company_a string, company_b string, {stats_schema}",
    )


def _pair_window() -> WindowSpec:
    return Window.partitionBy(*PAIR_KEY).orderBy("utc_day")


def _compute_spreads(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute log prices ``a`` and ``b`` and the fitted spread's z-score ``z`` for each pair and overlapping day.

    Each pair is shuffled as a single row and only exploded into daily rows in the task that simulates its trades.
    """
    pairs = materialize(pairs)
    paired_symbols = pairs.select(F.explode(F.array(*PAIR_KEY)).alias("company"))
    log_closes = materialize(
        _gather_log_closes(
            closes.join(paired_symbols.hint("merge"), "company", "left_semi")
        )
    )
    for leg in "ab":
        pairs = pairs.join(
            log_closes.toDF(f"company_{leg}", leg).hint("merge"), f"company_{leg}"
        )

    day = F.col("day")
    spread = F.col("a") - F.col("hedge_ratio") * F.col("b")
    leg_log_prices = {
        leg: F.element_at(
            f"{leg}.values", F.array_position(f"{leg}.days", day).cast("int")
        )
        for leg in "ab"
    }
    return (
        pairs.withColumn("day", F.explode(F.array_intersect("a.days", "b.days")))
        .where(day.isNotNull())
        .withColumns({"utc_day": F.date_from_unix_date(day), **leg_log_prices})
        .withColumn("z", (spread - F.col("spread_mean")) / F.col("spread_deviation"))
        .withColumn("last_z", F.lag("z").over(_pair_window()))
    )


def _simulate_trades(
    spreads: DataFrame, in_trading_period: Column, entry_z: float, cost: float
) -> DataFrame:
    """Add the ``position`` taken at each close, the previous close's position (``held``) and the daily ``profit``."""
    z = F.col("z")
    hedge_ratio = F.col("hedge_ratio")
    previous_position = F.col("held")
    signal = (
        F.when(~in_trading_period, 0.0)
        .when(F.abs(z) >= entry_z, -F.signum(z))
        .when(z * F.col("last_z") <= 0, 0.0)
    )
    return_a, return_b = (
        F.expm1(F.col(leg) - F.lag(leg).over(_pair_window())) for leg in "ab"
    )
    gross_return = (
        previous_position
        * (return_a - hedge_ratio * return_b)
        / (1 + F.abs(hedge_ratio))
    )
    return (
        spreads.withColumn(
            "position",
            zero_if_null(F.last(signal, ignorenulls=True).over(_pair_window())),
        )
        .withColumn("held", F.lag("position", 1, 0.0).over(_pair_window()))
        .withColumn(
            "profit",
            zero_if_null(gross_return)
            - cost * F.abs(F.col("position") - previous_position),
        )
    )


def backtest(
    closes: DataFrame,
    holdout_fraction: Fraction = Fraction(1, 4),
    entry_z: float = 2.0,
    cost: float = 0.0005,
) -> DataFrame:
    """Backtest pairs trading and return one row of out-of-sample results per cointegrated pair.

    The earlier days are the formation period, where ``log a`` is regressed on ``log b`` for every strongly correlated
    pair. In the trading period, the latest ``holdout_fraction`` of days, a mean-reverting spread is sold when its
    z-score reaches ``entry_z``, bought when it reaches ``-entry_z``, and closed when it crosses its mean. Returns
    accrue from the next close, per unit of gross exposure and net of ``cost`` per unit traded.
    """
    daily_closes, in_trading_period = prepare_time_holdout(
        closes.select("company", "utc_day", "c"), holdout_fraction
    )
    daily_pnl = _simulate_trades(
        _compute_spreads(
            find_cointegrated_pairs(daily_closes.where(~in_trading_period)),
            daily_closes,
        ),
        in_trading_period,
        entry_z,
        cost,
    )
    reversion_coef = F.max("pull")
    position = F.col("position")
    previous_position = F.col("held")
    return daily_pnl.groupBy(*PAIR_KEY).agg(
        *[
            F.max(name).alias(name)
            for name in ("correlation", "hedge_ratio", "reversion_t")
        ],
        F.when(reversion_coef > -1, -math.log(2) / F.log1p(reversion_coef)).alias(
            "half_life_days"
        ),
        F.count_if(in_trading_period).alias("trading_days"),
        F.count_if(previous_position != 0).alias("held_days"),
        F.count_if((position != 0) & (position != previous_position)).alias("entries"),
        F.product(1 + F.col("profit")).alias("growth"),
    )
