"""Simulate order execution against stored one-second bars to check whether a signal could have been traded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import clip, zero_if_null, divide_if_positive
from quoteloom.functions.times import DAY, HOUR, MINUTE, utc_day
from quoteloom.operators import sentiment
from quoteloom.operators.bars import BAR_ORDER, intraday_order
from quoteloom.operators.ordered import preceding_sum, with_preceding

# Inclusive bounds of the trading session, in seconds since UTC midnight.
SESSION = (13 * HOUR + 30 * MINUTE, 20 * HOUR - 1)

_ORDER_KEY = ["company", "utc_day"]


def generate_sentiment_orders(sentiments: DataFrame) -> DataFrame:
    """Generate a next-day order per symbol and day with nonzero tone: ``buy`` if positive, ``sell`` if negative."""
    signals = sentiment.daily_totals(sentiments).where(F.col("tone") != 0)
    side = F.when(F.col("tone") > 0, "buy").otherwise("sell")
    return signals.select(
        "company", F.date_add("utc_day", 1).alias("utc_day"), side.alias("side")
    )


def replay_orders(
    orders: DataFrame, bars: DataFrame, order_size: int = 1000, volume_divisor: int = 10
) -> DataFrame:
    """Simulate orders of ``order_size`` shares and return their ``filled`` quantity, average price and last fill time.

    Each order fills against its symbol's bars for that day's session in time order, taking up to ``1 / volume_divisor``
    of each bar's volume in whole shares. The unfilled remainder expires. Orders are dropped on days when no symbol
    has a bar.
    """
    dated_bars = bars.withColumn("utc_day", utc_day("seconds_timestamp"))
    available_shares = F.floor(
        clip(F.col("volume") / volume_divisor, 0, order_size)
    ).alias("on_offer")
    session_bars = dated_bars.where(
        F.pmod("seconds_timestamp", F.lit(DAY)).between(*SESSION)
        & F.col("utc_day").isNotNull()
    )
    session_bars = session_bars.select(
        *_ORDER_KEY, *BAR_ORDER, "price", available_shares
    )
    fill_quantity = F.least(
        "on_offer", F.greatest(order_size - zero_if_null("offered_before"), F.lit(0))
    )
    fills = (
        with_preceding(
            session_bars,
            _ORDER_KEY,
            BAR_ORDER,
            offered_before=preceding_sum("on_offer"),
        )
        .groupBy(*_ORDER_KEY)
        .agg(
            F.sum(fill_quantity).alias("filled"),
            F.min_by("price", intraday_order()).alias("arrival_price"),
            divide_if_positive(
                F.sum(fill_quantity * F.col("price")), F.sum(fill_quantity)
            ).alias("fill_price"),
            F.max(F.when(fill_quantity > 0, F.col("seconds_timestamp"))).alias(
                "last_fill_second"
            ),
        )
    )
    trading_day_orders = orders.join(
        F.broadcast(dated_bars.select("utc_day").distinct()), "utc_day", "left_semi"
    )
    return trading_day_orders.join(fills, _ORDER_KEY, "left").fillna({"filled": 0})
