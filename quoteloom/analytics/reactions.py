"""Point-in-time joins of prices and sentiment, without look-ahead bias.

``closes`` is the output of ``operators.prices.closes``, and ``sentiments`` has one row per symbol and timestamp.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from quoteloom.analytics.intraday import aggregate_per_second
from quoteloom.functions.numbers import (
    floor_div,
    zero_if_null,
    pearson,
    divide_if_positive,
)
from quoteloom.functions.times import DAY, HOUR
from quoteloom.operators import prices, sentiment
from quoteloom.operators.ordered import preceding_value, with_preceding
from quoteloom.operators.prices import daily_window
from quoteloom.runtime import TASK_BARS, materialize
from quoteloom.schemas import SCORES, SECOND_KEY


def with_sentiment_before_close(closes: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Add ``records``, ``mention`` and ``tone``, aggregated from the symbol's previous trading day up to this one.

    For example, Monday covers Friday to Sunday and excludes Monday itself. The first close covers all earlier days.
    """
    sum_columns = ("records", "mention", "net_mention")
    lagged_sentiment = sentiment.daily_totals(sentiments).select(
        "company", F.date_add("utc_day", 1).alias("utc_day"), *sum_columns
    )
    descending_window = Window.partitionBy("company").orderBy(F.desc("utc_day"))
    next_trading_day = F.min(F.when(F.col("c").isNotNull(), F.col("utc_day"))).over(
        descending_window
    )
    passthrough_aggs = [
        F.max(name).alias(name)
        for name in closes.columns
        if name not in ("company", "utc_day")
    ]
    return (
        closes.unionByName(lagged_sentiment, allowMissingColumns=True)
        .withColumn("utc_day", next_trading_day)
        .where(F.col("utc_day").isNotNull())
        .groupBy("company", "utc_day")
        .agg(
            *passthrough_aggs,
            *[zero_if_null(F.sum(name)).alias(name) for name in sum_columns],
        )
        .withColumn("tone", divide_if_positive("net_mention", "mention"))
    )


def join_returns_with_sentiment(closes: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Join each daily return with the sentiment aggregated since the previous close."""
    returns = prices.returns(with_sentiment_before_close(closes, sentiments))
    return returns.select(
        "company", "utc_day", "c", "day_return", "records", "mention", "tone"
    )


def _filter_sentiment_to_bar_range(
    sentiments: DataFrame, bars: DataFrame, min_age: int, max_age: int
) -> DataFrame:
    """Filter out sentiment that is too old for the first bar or too new for the last, using predicate pushdown."""
    min_timestamp, max_timestamp = bars.agg(
        F.min("seconds_timestamp"), F.max("seconds_timestamp")
    ).collect()[0]
    if min_timestamp is None:
        return sentiments.limit(0)
    return sentiments.where(
        F.col("seconds_timestamp").between(
            min_timestamp - max_age, max_timestamp - min_age
        )
    )


def asof_join_sentiment(
    bars: DataFrame, sentiments: DataFrame, min_age: int = HOUR, max_age: int = DAY
) -> DataFrame:
    """Join each bar to the symbol's latest sentiment row that is between ``min_age`` and ``max_age`` seconds old.

    Sentiment rows are shifted forward by ``min_age`` and unioned with the bars, and each bar takes the nearest
    preceding one. This avoids the fan-out of a range join, and skewed symbols are split into blocks.
    """
    timestamp = F.col("seconds_timestamp")
    shifted_sentiment = _filter_sentiment_to_bar_range(
        sentiments, bars, min_age, max_age
    ).select(
        "row_id",
        "company",
        (timestamp + min_age).alias("seconds_timestamp"),
        F.lit(False).alias("is_bar"),
        F.struct(timestamp.alias("sentiment_timestamp"), "mention", *SCORES).alias(
            "said"
        ),
    )
    bar_columns = ["row_id", *SECOND_KEY, "price"]
    events = bars.select(*bar_columns, F.lit(True).alias("is_bar")).unionByName(
        materialize(shifted_sentiment), allowMissingColumns=True
    )
    return (
        with_preceding(
            events,
            ["company"],
            ["seconds_timestamp", "is_bar", "row_id"],
            match=preceding_value("said"),
        )
        .where("is_bar")
        .withColumn(
            "match",
            F.when(
                timestamp - F.col("match.sentiment_timestamp") <= max_age,
                F.col("match"),
            ),
        )
        .select(*bar_columns, "match.*")
    )


def _compute_endpoints_and_hourly_closes(
    endpoints: DataFrame, bars: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each period endpoint's prices and volume within its clock hour, plus hourly closes flagged ``is_close``.

    Both use a single shuffle of the bars by symbol and hour, which also spreads a skewed symbol across partitions.
    """
    timestamp = F.col("seconds_timestamp")
    is_endpoint = F.col("said_at").isNotNull()
    is_start = timestamp == F.col("said_at") + HOUR
    hour = floor_div(timestamp, HOUR)
    events = (
        bars.unionByName(endpoints, allowMissingColumns=True)
        .repartition(num_partitions, "company", hour)
        .withColumn("hour", hour)
    )
    hour_window = Window.partitionBy("company", "hour")
    preceding_window = hour_window.orderBy(timestamp).rangeBetween(
        Window.unboundedPreceding, -1
    )
    descending_window = hour_window.orderBy(timestamp.desc())
    following_metrics = {
        "last_price": F.first("price", ignorenulls=True).over(descending_window),
        "volume_after": F.sum("volume").over(descending_window),
        "ends_after": F.count("said_at").over(descending_window),
        "is_close": ~is_endpoint
        & (timestamp == F.max(F.when(~is_endpoint, timestamp)).over(descending_window)),
    }
    preceding_metrics = {
        "price_before": F.last("price", ignorenulls=True).over(preceding_window),
        "volume_before": F.sum("volume").over(preceding_window),
    }
    return (
        aggregate_per_second(events, "hour", "said_at", "net_mention")
        .withColumns(following_metrics)
        .where("is_close OR ends_after > 0")
        .withColumns(preceding_metrics)
        .select(
            "company",
            "hour",
            "is_close",
            "price",
            "said_at",
            "net_mention",
            F.when(is_start, F.col("price_before")).alias("price_before"),
            F.when(is_start, F.col("last_price"))
            .otherwise(F.col("price_before"))
            .alias("last_price"),
            F.when(is_start, F.col("volume_after"))
            .otherwise(F.col("volume_before"))
            .alias("volume"),
        )
        .where(
            F.col("is_close")
            | (
                is_endpoint
                & F.coalesce("price_before", "last_price", "volume").isNotNull()
            )
        )
    )


def compute_price_reactions(sentiments: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the price move and volume from one to two hours after each sentiment timestamp.

    That period can span two clock hours. Its start and end points are unioned with the bars of those hours,
    and running totals give the volume after the start and before the end.
    """
    spark = bars.sparkSession
    timestamp = F.col("seconds_timestamp")
    observation = Observation()
    endpoints = _filter_sentiment_to_bar_range(
        sentiments,
        bars.observe(observation, F.count("*").alias("bars")),
        HOUR,
        2 * HOUR,
    ).select(
        "company",
        timestamp.alias("said_at"),
        "net_mention",
        F.explode(F.array(timestamp + HOUR, timestamp + 2 * HOUR)).alias(
            "seconds_timestamp"
        ),
    )
    num_partitions = max(
        math.ceil(observation.get["bars"] / TASK_BARS.of(spark)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    endpoints_and_closes = materialize(
        _compute_endpoints_and_hourly_closes(endpoints, bars, num_partitions)
    )
    traded_hour = F.when(F.col("last_price").isNotNull(), F.col("hour"))
    periods = (
        endpoints_and_closes.where("NOT is_close")
        .groupBy("company", "said_at", "net_mention")
        .agg(
            F.max("price_before").alias("price_before"),
            F.min(traded_hour).alias("hour"),
            F.max_by("last_price", traded_hour).alias("end_price"),
            F.sum("volume").alias("volume"),
        )
    )
    # If no bar precedes the start within its clock hour, fall back to the close before the first traded hour.
    previous_close = F.lag("price").over(Window.partitionBy("company").orderBy("hour"))
    hourly_opens = endpoints_and_closes.where("is_close").select(
        "company", "hour", previous_close.alias("open")
    )
    start_price = F.coalesce("price_before", "open")
    return periods.join(hourly_opens, ["company", "hour"]).select(
        "company",
        F.col("said_at").alias("seconds_timestamp"),
        "net_mention",
        start_price.alias("start_price"),
        "end_price",
        (F.col("end_price") / start_price).alias("price_ratio"),
        "volume",
    )


def compute_lead_lag_correlations(
    closes: DataFrame, sentiments: DataFrame, max_lag: int = 5, min_pairs: int = 10
) -> DataFrame:
    """Compute the per-symbol correlation between daily tone and the return ``lag_days`` calendar days later."""
    tones = (
        sentiment.daily_totals(sentiments)
        .select("company", "utc_day", "tone")
        .where(F.col("tone").isNotNull())
    )
    returns = prices.returns(closes).select("company", "utc_day", "day_return")
    lagged_returns = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.max("day_return")
            .over(daily_window().rangeBetween(lag, lag))
            .alias("later"),
        )
        for lag in range(-max_lag, max_lag + 1)
    ]
    return (
        tones.unionByName(returns, allowMissingColumns=True)
        .withColumn("lagged", F.array(*lagged_returns))
        .where(F.col("tone").isNotNull())
        .select("company", "tone", F.inline("lagged"))
        .where(F.col("later").isNotNull())
        .groupBy("company", "lag_days")
        .agg(F.count("*").alias("pairs"), pearson("tone", "later").alias("correlation"))
        .where(F.col("pairs") >= min_pairs)
    )
