"""Daily anomaly scoring per symbol, to detect hype or bad data.

The baseline is estimated at two levels. Each metric is first standardized by the symbol's own median and scale.
Each day is then scored by its Mahalanobis distance under the market-wide covariance of the standardized metrics,
which captures how they move together. A wide range therefore scores lower on heavy volume than on no volume.
The full history is used, so this is an audit of stored data, not a trading signal.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import clip, zero_if_null
from quoteloom.functions.times import utc_day
from quoteloom.operators import sentiment
from quoteloom.operators.bars import last_price
from quoteloom.operators.prices import (
    daily_window,
    candle_fault_conditions,
    latest_candles,
)
from quoteloom.runtime import materialize

# Minimum scale for each metric, so that a symbol with zero variance still has finite scores.
METRIC_SCALE_FLOORS = {
    "return_z": 0.002,
    "range_z": 0.002,
    "volume_z": 0.1,
    "mention_z": 0.5,
    "feed_gap_z": 0.005,
}
# With five normally distributed metrics, about one day in 7,000 would exceed this threshold.
ANOMALY_SCORE_THRESHOLD = 5.0

# Factors that convert the median and 90th percentile absolute deviation to a standard deviation, assuming normality.
_MAD_TO_STDDEV = 1.4826
_P90_TO_STDDEV = 0.608
# Added to daily mentions before taking the log, so that a few posts about a rarely mentioned symbol are not a spike.
_BACKGROUND_MENTIONS = 5
_OUTLIER_Z_SCORE = 3.0
_IMPLAUSIBLE_Z_SCORE = 10.0
_RIDGE_PENALTY = 0.1


def _compute_metrics(
    raw_prices: DataFrame, sentiments: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the log return, range, volume, mentions and gap to the feed's last price for each current candle.

    The sentiment table has no rows for zero mentions. If it has any row for a day, symbols without one default to
    zero mentions; on other days their mentions are null.
    """
    join_keys = ["company", "utc_day"]
    candles = latest_candles(raw_prices).withColumn("utc_day", utc_day("day_timestamp"))
    daily_mentions = sentiment.daily_totals(sentiments).select(*join_keys, "mention")
    sentiment_days = daily_mentions.select(
        "utc_day", F.lit(0).alias("silence")
    ).distinct()
    bar_closes = bars.groupBy(
        "company", utc_day("seconds_timestamp").alias("utc_day")
    ).agg(last_price().alias("bar_close"))
    log_close = F.log("c")
    previous_log_close = F.last(log_close, ignorenulls=True).over(
        daily_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candles.join(daily_mentions, join_keys, "left")
        .join(bar_closes, join_keys, "left")
        .join(F.broadcast(sentiment_days), "utc_day", "left")
        .select(
            *join_keys,
            F.greatest(*candle_fault_conditions().values()).alias("broken"),
            (log_close - previous_log_close).alias("return_z"),
            (F.log("h") - F.log("l")).alias("range_z"),
            F.log1p("v").alias("volume_z"),
            F.log(F.coalesce("mention", "silence") + _BACKGROUND_MENTIONS).alias(
                "mention_z"
            ),
            (F.log("bar_close") - log_close).alias("feed_gap_z"),
        )
    )


def _standardize_per_symbol(metrics: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("company")
    centred = metrics.withColumns(
        {
            name: F.col(name) - F.median(name).over(symbol_window)
            for name in METRIC_SCALE_FLOORS
        }
    )
    scales = {
        name: F.median(F.abs(name)).over(symbol_window) * _MAD_TO_STDDEV
        for name in METRIC_SCALE_FLOORS
    }
    # Most symbols have no mentions on most days, so scaling by the MAD would make ordinary activity look extreme.
    scales["mention_z"] = (
        F.percentile(F.abs("mention_z"), 0.9).over(symbol_window) * _P90_TO_STDDEV
    )
    return centred.withColumns(
        {
            name: F.col(name) / F.greatest(scales[name], F.lit(floor))
            for name, floor in METRIC_SCALE_FLOORS.items()
        }
    )


def _mahalanobis_distance(scaled_metrics: DataFrame) -> Column:
    """Compute the Mahalanobis distance using the metrics' correlation matrix, estimated with outliers clipped."""
    z_scores = [zero_if_null(name) for name in METRIC_SCALE_FLOORS]
    clipped = [
        clip(z_score, -_OUTLIER_Z_SCORE, _OUTLIER_Z_SCORE) for z_score in z_scores
    ]
    moment_aggs = [
        zero_if_null(F.avg(x * y)) for x, y in combinations_with_replacement(clipped, 2)
    ]
    moments = np.zeros((len(z_scores), len(z_scores)))
    moments[np.triu_indices(len(z_scores))] = scaled_metrics.agg(
        *moment_aggs
    ).collect()[0]
    scale = np.sqrt(np.where(moments.diagonal() > 0, moments.diagonal(), 1))
    correlation = (1 - _RIDGE_PENALTY) * (moments + moments.T) / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1)
    whitening_matrix = np.tril(np.linalg.inv(np.linalg.cholesky(correlation)))
    whitened = [
        sum(z_score * weight for z_score, weight in zip(z_scores, row) if weight)
        for row in whitening_matrix.tolist()
    ]
    return F.sqrt(sum(component * component for component in whitened))


def score_daily_anomalies(
    raw_prices: DataFrame, sentiments: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the standardized metrics (null where unknown), anomaly ``score`` and ``finding`` for each current candle.

    ``bad_data`` marks a candle that is incomplete, invalid or inconsistent with the live feed, or whose extreme return
    is not reflected in its range, as with an unadjusted split. Its score is increased by ``ANOMALY_SCORE_THRESHOLD`` so
    it ranks above every normal day. Other anomalies are ``hype`` if mentions spike and ``unusual_trading`` otherwise.
    All remaining days are ``normal``.
    """
    scaled_metrics = materialize(
        _standardize_per_symbol(_compute_metrics(raw_prices, sentiments, bars))
    )
    is_implausible_return = (F.abs("return_z") > _IMPLAUSIBLE_Z_SCORE) & (
        F.col("range_z") < _OUTLIER_Z_SCORE
    )
    is_bad_data = (
        F.col("broken")
        | is_implausible_return
        | (F.abs("feed_gap_z") > _IMPLAUSIBLE_Z_SCORE)
    )
    score = _mahalanobis_distance(scaled_metrics) + F.when(
        is_bad_data, ANOMALY_SCORE_THRESHOLD
    ).otherwise(0)
    finding = (
        F.when(is_bad_data, "bad_data")
        .when(F.col("score") < ANOMALY_SCORE_THRESHOLD, "normal")
        .when(F.col("mention_z") > _OUTLIER_Z_SCORE, "hype")
        .otherwise("unusual_trading")
    )
    return (
        scaled_metrics.withColumn("score", score)
        .withColumn("finding", finding)
        .drop("broken")
    )
