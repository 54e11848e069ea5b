"""Per-symbol technical indicators over daily prices. Takes the output of ``operators.prices.closes``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.times import explode_periods
from quoteloom.operators import series
from quoteloom.operators.prices import daily_window

_RSI_PERIOD = 14
_MOMENTUM_SCHEMA = "company string, utc_day date, ema_12 double, ema_26 double, macd double, macd_signal double, rsi_14 double"


def resample_candles(
    closes: DataFrame, period_kinds: tuple[str, ...] = ("week", "month", "quarter")
) -> DataFrame:
    """Resample daily candles to longer periods, including incomplete ones."""
    return (
        closes.select("*", explode_periods("utc_day", period_kinds))
        .groupBy("company", "period_kind", "period_start")
        .agg(
            F.min_by("o", "utc_day").alias("o"),
            F.max("h").alias("h"),
            F.min("l").alias("l"),
            F.max_by("c", "utc_day").alias("c"),
            F.sum("v").alias("v"),
            F.count("*").alias("trading_days"),
        )
    )


def compute_bollinger_bands(closes: DataFrame) -> DataFrame:
    """Compute the 20-period moving average, Bollinger Bands at two standard deviations, and the 52-week range."""
    window_20 = daily_window().rowsBetween(-19, 0)
    window_52w = daily_window().rangeBetween(-363, 0)
    has_full_window = F.row_number().over(daily_window()) >= 20
    mean, stddev = F.col("mean_20"), F.col("sd_20")
    return closes.withColumns(
        {
            "mean_20": F.when(has_full_window, F.avg("c").over(window_20)),
            "sd_20": F.when(has_full_window, F.stddev_samp("c").over(window_20)),
            "high_52w": F.max("c").over(window_52w),
            "low_52w": F.min("c").over(window_52w),
        }
    ).select(
        "company",
        "utc_day",
        "c",
        mean,
        stddev,
        (mean + 2 * stddev).alias("upper_band"),
        (mean - 2 * stddev).alias("lower_band"),
        "high_52w",
        "low_52w",
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute exponential moving averages with smoothing factor ``alpha``, seeded with the first row."""
    ema = values.copy()
    for row in range(1, len(values)):
        ema[row] = ema[row - 1] + alpha * (values[row] - ema[row - 1])
    return ema


def _compute_rsi(close: np.ndarray) -> np.ndarray:
    rsi = np.full(close.shape, np.nan)
    if len(close) > _RSI_PERIOD:
        deltas = np.diff(close, axis=0)
        avg_gain, avg_loss = (
            _compute_ema(
                np.vstack([changes[:_RSI_PERIOD].mean(axis=0), changes[_RSI_PERIOD:]]),
                1 / _RSI_PERIOD,
            )
            for changes in (np.maximum(deltas, 0), np.maximum(-deltas, 0))
        )
        neutral_rsi = np.full(avg_gain.shape, 50.0)
        rsi[_RSI_PERIOD:] = np.divide(
            100 * avg_gain,
            avg_gain + avg_loss,
            out=neutral_rsi,
            where=avg_gain + avg_loss > 0,
        )
    return rsi


def _compute_momentum_batch(batch: pa.RecordBatch) -> dict:
    close, valid_mask = series.to_padded_matrix(batch["values"])
    fast_ema = _compute_ema(close, 2 / (12 + 1))
    slow_ema = _compute_ema(close, 2 / (26 + 1))
    indicators = {
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "macd": fast_ema - slow_ema,
        "macd_signal": _compute_ema(fast_ema - slow_ema, 2 / (9 + 1)),
        "rsi_14": _compute_rsi(close),
    }
    return {
        "company": batch["company"].take(np.nonzero(valid_mask.T)[0]),
        "utc_day": batch["days"].flatten().cast(pa.date32()),
        **{
            name: pa.array(values.T[valid_mask.T], from_pandas=True)
            for name, values in indicators.items()
        },
    }


def compute_momentum_indicators(closes: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs, MACD with its 9-period signal line, and Wilder's 14-period RSI."""
    return series.map_batches(
        series.aggregate_series(closes, "c"), _compute_momentum_batch, _MOMENTUM_SCHEMA
    )


def compute_max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    epoch_day = F.unix_date("utc_day")
    # Negate the day so that the struct max breaks ties by earliest date.
    running_peak = F.max(
        F.struct("c", (-epoch_day).alias("earliness"), "utc_day")
    ).over(daily_window())
    drawdown = F.struct(
        (1 - F.col("c") / F.col("peak.c")).alias("depth"),
        (-epoch_day).alias("earliness"),
        "utc_day",
        "peak",
    )
    with_drawdown = closes.withColumn("peak", running_peak).withColumn(
        "worst", F.max(drawdown).over(Window.partitionBy("company"))
    )
    has_drawdown = F.col("worst.depth") > 0
    is_recovered = (
        has_drawdown
        & (F.col("utc_day") > F.col("worst.utc_day"))
        & (F.col("c") >= F.col("worst.peak.c"))
    )
    return with_drawdown.groupBy("company").agg(
        F.max("worst.depth").alias("max_drawdown"),
        F.max(F.when(has_drawdown, F.col("worst.peak.utc_day"))).alias("peak_day"),
        F.max(F.when(has_drawdown, F.col("worst.utc_day"))).alias("trough_day"),
        F.min(F.when(is_recovered, F.col("utc_day"))).alias("recovery_day"),
    )


def adjust_for_splits(closes: DataFrame) -> DataFrame:
    """Back-adjust closes and volumes for stock splits.

    A split is inferred when the ratio of the previous close to the open is within 5% of an integer from 2 to 10.
    """
    price_ratio = F.when(F.col("o") > 0, F.lag("c").over(daily_window()) / F.col("o"))
    rounded_ratio = F.floor(F.when(F.col("drop") < 11, F.col("drop")) + 0.5)
    is_split = rounded_ratio.between(2, 10) & F.try_divide(
        "drop", rounded_ratio
    ).between(0.95, 1.05)
    later_days_window = (
        Window.partitionBy("company")
        .orderBy(F.desc("utc_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.col("factor")
    return (
        closes.withColumn("drop", price_ratio)
        .withColumn(
            "split_ratio", F.when(is_split, rounded_ratio).otherwise(1).cast("int")
        )
        .withColumn(
            "factor",
            F.coalesce(F.product("split_ratio").over(later_days_window), F.lit(1.0)),
        )
        .select(
            "company",
            "utc_day",
            "split_ratio",
            factor,
            (F.col("c") / factor).alias("adjusted_c"),
            (F.col("v") * factor).alias("adjusted_v"),
        )
    )
