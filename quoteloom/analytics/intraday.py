"""Intraday time series. Takes the output of ``operators.bars.filter_priced_bars`` unless stated otherwise.

The data is skewed: one symbol can hold a third of all bars. Bars are therefore aggregated per second, minute or
bucket first, which allows partial aggregation before the shuffle. Windows then cover a single day of those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import (
    floor_div,
    floor_to,
    zero_if_null,
    divide_if_positive,
)
from quoteloom.functions.times import DAY, MINUTE, to_epoch_day, utc_day
from quoteloom.operators.bars import (
    BAR_ORDER,
    last_price,
    ohlc,
    intraday_order,
    turnover,
)
from quoteloom.operators.ordered import preceding_sum, with_preceding
from quoteloom.schemas import SECOND_KEY

_FIVE_MINUTES = 5 * MINUTE
_HALF_HOUR = 30 * MINUTE


def aggregate_per_second(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the last ``price`` and total ``volume`` and ``turnover`` per symbol, second and any ``extra_keys``."""
    return bars.groupBy(*extra_keys, *SECOND_KEY).agg(
        F.max_by("price", "row_id").alias("price"),
        F.sum("volume").alias("volume"),
        F.sum(turnover()).alias("turnover"),
    )


def candles(bars: DataFrame, widths: tuple[int, ...] = (60, 300, 3600)) -> DataFrame:
    """Build candles for each of ``widths`` (seconds). Bars are aggregated once at a common width, then rolled up."""
    base_candles = bars.groupBy(
        "company", floor_to("seconds_timestamp", math.gcd(DAY, *widths)).alias("start")
    ).agg(
        *ohlc(intraday_order()),
        F.sum("volume").alias("v"),
        F.sum(turnover()).alias("turnover"),
        F.count("*").alias("bars"),
    )
    buckets = [
        F.struct(
            F.lit(width).alias("width_seconds"),
            floor_to("start", width).alias("bucket_start"),
        )
        for width in widths
    ]
    return (
        base_candles.select("*", F.inline(F.array(*buckets)))
        .groupBy("company", "width_seconds", "bucket_start")
        .agg(
            F.min_by("o", "start").alias("o"),
            F.max("h").alias("h"),
            F.min("l").alias("l"),
            F.max_by("c", "start").alias("c"),
            F.sum("v").alias("v"),
            divide_if_positive(F.sum("turnover"), F.sum("v")).alias("vwap"),
            F.sum("bars").alias("bars"),
        )
    )


def compute_running_vwap(bars: DataFrame) -> DataFrame:
    """Compute the cumulative VWAP since midnight and the rolling five-minute VWAP for each second with trades."""
    second = F.col("seconds_timestamp")
    # Replicate each day's last minutes into the next day's partition so rolling windows can span midnight.
    partition_days = F.sequence(
        to_epoch_day(second), to_epoch_day(second + _FIVE_MINUTES - 1)
    )
    is_same_day = F.col("day") == to_epoch_day(second)
    day_window = Window.partitionBy("company", "day").orderBy(second)
    window_5m = day_window.rangeBetween(1 - _FIVE_MINUTES, 0)
    day_volume = F.sum(F.when(is_same_day, F.col("volume"))).over(day_window)
    return (
        aggregate_per_second(bars)
        .withColumn("day", F.explode(partition_days))
        .withColumns(
            {
                "day_volume": day_volume,
                "day_vwap": divide_if_positive(
                    F.sum(F.when(is_same_day, F.col("turnover"))).over(day_window),
                    day_volume,
                ),
                "vwap_5m": divide_if_positive(
                    F.sum("turnover").over(window_5m), F.sum("volume").over(window_5m)
                ),
            }
        )
        .where(is_same_day)
        .select(*SECOND_KEY, "price", "day_volume", "day_vwap", "vwap_5m")
    )


def forward_fill_minutes(bars: DataFrame) -> DataFrame:
    """Return one row per minute from each symbol's first to last bar of the day, forward-filling the price."""
    minute_bars = bars.groupBy(
        "company", floor_to("seconds_timestamp", MINUTE).alias("minute")
    ).agg(last_price().alias("price"), F.sum("volume").alias("volume"))
    next_minute = F.lead("minute").over(
        Window.partitionBy("company", to_epoch_day("minute")).orderBy("minute")
    )
    idle_minutes = zero_if_null(
        floor_div(next_minute - F.col("minute"), MINUTE) - 1
    ).cast("int")
    stale_minutes = F.col("stale_minutes")
    return (
        minute_bars.withColumn("idle_minutes", idle_minutes)
        .withColumn("stale_minutes", F.explode(F.sequence(F.lit(0), "idle_minutes")))
        .select(
            "company",
            (F.col("minute") + stale_minutes * MINUTE).alias("minute_start"),
            "price",
            F.when(stale_minutes == 0, F.col("volume")).otherwise(0.0).alias("volume"),
            stale_minutes,
        )
    )


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility from log returns between non-empty five-minute buckets."""
    buckets = bars.groupBy(
        "company", floor_to("seconds_timestamp", _FIVE_MINUTES).alias("start")
    ).agg(last_price().alias("price"))
    previous_price = F.lag("price").over(
        Window.partitionBy("company", "utc_day").orderBy("start")
    )
    log_return = F.col("move")
    return (
        buckets.withColumn("utc_day", utc_day("start"))
        .withColumn("move", F.log(F.col("price") / previous_price))
        .groupBy("company", "utc_day")
        .agg(
            F.count(log_return).alias("moves"),
            F.sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_volume_profile(stored_bars: DataFrame) -> DataFrame:
    """Compute each symbol's volume distribution over the day's 48 half-hour slots, including bars with no price."""
    slot = (
        floor_div(F.pmod("seconds_timestamp", F.lit(DAY)), _HALF_HOUR)
        .cast("int")
        .alias("slot")
    )
    slot_volumes = (
        stored_bars.where(F.col("volume") > 0)
        .groupBy("company", slot, to_epoch_day("seconds_timestamp"))
        .agg(F.sum("volume").alias("volume"))
        .groupBy("company", "slot")
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("active_days"))
    )
    cumulative_window = Window.partitionBy("company").orderBy("slot")
    total_volume = F.sum("volume").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return slot_volumes.withColumns(
        {
            "volume_share": F.col("volume") / total_volume,
            "cumulative_share": F.sum("volume").over(cumulative_window) / total_volume,
        }
    )


def build_volume_candles(bars: DataFrame, candle_volume: int = 10_000) -> DataFrame:
    """Build candles that start at each multiple of ``candle_volume`` in cumulative volume. Bars are never split.

    Volumes are summed as integer thousandths so that candle boundaries do not depend on summation order.
    """
    scaled_bars = bars.select(
        "company",
        *BAR_ORDER,
        "price",
        F.floor(F.col("volume") * 1000 + 0.5).alias("thousandths"),
    )
    with_prior_volume = with_preceding(
        scaled_bars.where(F.col("thousandths") > 0),
        ["company"],
        BAR_ORDER,
        earlier=preceding_sum("thousandths"),
    )
    candle_number = floor_div(zero_if_null("earlier"), candle_volume * 1000).alias(
        "candle_number"
    )
    return with_prior_volume.groupBy("company", candle_number).agg(
        F.min("seconds_timestamp").alias("first_second"),
        F.max("seconds_timestamp").alias("last_second"),
        *ohlc(zero_if_null("earlier")),
        (F.sum("thousandths") / 1000).alias("v"),
        F.count("*").alias("bars"),
    )
