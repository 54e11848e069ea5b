"""Data quality checks for duplicate, missing, invalid and stale records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import any_of, zero_if_null, divide_if_positive
from quoteloom.functions.times import DAY, to_epoch_day, utc_day
from quoteloom.operators import bars as bar_ops
from quoteloom.operators.prices import daily_window, candle_fault_conditions
from quoteloom.schemas import DAY_KEY
from quoteloom.sources.symbols import Symbols

_PRICE_SALT_BUCKETS = 16


def compute_table_counts(**tables: tuple[DataFrame, str]) -> DataFrame:
    """Compute exact row, key and symbol counts per table and day. Pass each table as ``name=(df, time_column)``."""

    def count_per_symbol_day(name: str, df: DataFrame, time_column: str) -> DataFrame:
        key_counts = df.groupBy("company", time_column).agg(
            F.count("*").alias("row_count")
        )
        symbol_counts = key_counts.groupBy(
            "company", utc_day(time_column).alias("utc_day")
        ).agg(F.sum("row_count").alias("row_count"), F.count("*").alias("key_count"))
        return symbol_counts.withColumn("store", F.lit(name))

    symbol_counts = reduce(
        DataFrame.unionByName,
        [count_per_symbol_day(name, *table) for name, table in tables.items()],
    )
    daily_counts = symbol_counts.groupBy("store", "utc_day").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("key_count").alias("key_count"),
        F.count("*").alias("companies"),
    )
    return daily_counts.withColumn(
        "surplus_rows", F.col("row_count") - F.col("key_count")
    )


def audit_prices(raw_prices: DataFrame, symbols: Symbols) -> DataFrame:
    """Count duplicate days and incomplete, non-positive and out-of-range rows for each stored or tracked symbol."""
    fault_conditions = {
        f"{name}_rows": condition
        for name, condition in candle_fault_conditions().items()
    }
    row_conditions = {
        **fault_conditions,
        "clean_rows": ~F.coalesce(any_of(fault_conditions.values()), F.lit(False)),
    }
    daily_counts = raw_prices.groupBy(*DAY_KEY).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in row_conditions.items()
        ],
    )
    tracked_symbols = symbols.frame.withColumn("listed", F.lit(True))
    return (
        daily_counts.unionByName(tracked_symbols, allowMissingColumns=True)
        .groupBy("company")
        .agg(
            (F.count("listed") > 0).alias("tracked"),
            zero_if_null(F.sum("row_count")).alias("row_count"),
            F.count_if(F.col("row_count") > 1).alias("repeated_days"),
            *[zero_if_null(F.sum(name)).alias(name) for name in row_conditions],
        )
    )


def find_history_gaps(raw_prices: DataFrame, symbols: Symbols) -> DataFrame:
    """Find ranges of consecutive market days missing for each tracked symbol after its first stored day.

    A market day is one on which any symbol has a row. Gaps are derived from a symbol's consecutive
    stored days, which avoids generating a row for each missing day.
    """
    symbol_days = raw_prices.select(
        "company", utc_day("day_timestamp").alias("utc_day")
    )
    # There is at most one row per calendar day, so an unpartitioned window and a broadcast are safe.
    date_window = Window.orderBy("utc_day")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    market_days = (
        symbol_days.select("utc_day")
        .distinct()
        .select(
            "utc_day",
            F.row_number().over(date_window).alias("number"),
            F.lag("utc_day").over(date_window).alias("day_before"),
            F.lead("utc_day").over(date_window).alias("gap_start"),
            F.count("*").over(unbounded_window).alias("last_number"),
            F.max("utc_day").over(unbounded_window).alias("last_day"),
        )
    )
    next_day_number = F.lead("number").over(daily_window())
    missing_days = F.coalesce(next_day_number - 1, F.col("last_number")) - F.col(
        "number"
    )
    return (
        symbols.keep(symbol_days.distinct())
        .join(F.broadcast(market_days), "utc_day")
        .select(
            "company",
            "gap_start",
            F.coalesce(
                F.lead("day_before").over(daily_window()), F.col("last_day")
            ).alias("gap_end"),
            missing_days.alias("missing_days"),
            next_day_number.isNull().alias("open_ended"),
        )
        .where(F.col("missing_days") > 0)
    )


def reconcile_bars(bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Reconcile the feed's bars with the provider's daily candles, per symbol on every day that has bars."""
    join_keys = ["company", "utc_day"]
    dated_bars = bars.withColumn("utc_day", utc_day("seconds_timestamp"))
    candles = closes.join(
        F.broadcast(dated_bars.select("utc_day").distinct()), "utc_day", "left_semi"
    )
    # Pre-aggregate bars by price, then salt the join to spread a skewed symbol-day across several tasks.
    price_levels = dated_bars.groupBy(*join_keys, "price").agg(
        F.max(bar_ops.intraday_order()).alias("last_bar"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )
    price_levels = price_levels.withColumn(
        "salt", F.pmod(F.hash("price"), F.lit(_PRICE_SALT_BUCKETS))
    )
    bounds = candles.select(
        *join_keys,
        "l",
        "h",
        F.explode(F.sequence(F.lit(0), F.lit(_PRICE_SALT_BUCKETS - 1))).alias("salt"),
    )
    is_out_of_range = (F.col("price") < F.col("l")) | (F.col("price") > F.col("h"))
    daily_summary = (
        price_levels.join(bounds, [*join_keys, "salt"], "left")
        .unionByName(candles.select(*join_keys, "c", "v"), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.max_by("price", "last_bar").alias("bar_close"),
            F.sum("volume").alias("bar_volume"),
            F.max("c").alias("candle_close"),
            F.max("v").alias("candle_volume"),
            zero_if_null(F.sum(F.when(is_out_of_range, F.col("bars")))).alias(
                "bars_outside"
            ),
        )
    )
    no_bars = F.col("bar_close").isNull()
    no_candle = F.col("candle_close").isNull()
    return daily_summary.select(
        *join_keys,
        F.when(no_bars, "candle_only")
        .when(no_candle, "bars_only")
        .otherwise("both")
        .alias("presence"),
        "bar_close",
        "bar_volume",
        "candle_close",
        "candle_volume",
        (F.col("bar_close") / F.col("candle_close")).alias("close_ratio"),
        divide_if_positive("bar_volume", "candle_volume").alias("volume_share"),
        F.when(~no_bars & ~no_candle, F.col("bars_outside")).alias("bars_outside"),
    )


def build_latest_snapshot(
    symbols: Symbols, closes: DataFrame, bars: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Return the latest close, bar and sentiment per tracked symbol; old or null values indicate a stale feed.

    ``mention_24h`` covers the 24 hours ending at the latest sentiment timestamp across all symbols.
    """
    last_close = closes.groupBy("company").agg(
        F.max("utc_day").alias("close_day"),
        F.max_by("c", "utc_day").alias("last_close"),
    )
    last_bar = (
        bars.groupBy("company", to_epoch_day("seconds_timestamp"))
        .agg(
            F.max("seconds_timestamp").alias("second"),
            bar_ops.last_price().alias("price"),
        )
        .groupBy("company")
        .agg(
            F.max("second").alias("bar_second"),
            F.max_by("price", "second").alias("bar_price"),
        )
    )
    latest_timestamp = sentiments.agg(F.max("seconds_timestamp")).scalar()
    recent_mentions = F.when(
        F.col("seconds_timestamp") > latest_timestamp - DAY, F.col("mention")
    )
    last_sentiment = (
        sentiments.withColumn("recent", recent_mentions)
        .groupBy("company")
        .agg(
            F.max("seconds_timestamp").alias("sentiment_second"),
            F.sum("recent").alias("mention_24h"),
        )
    )
    return (
        symbols.frame.join(last_close, "company", "left")
        .join(last_bar, "company", "left")
        .join(last_sentiment, "company", "left")
        .fillna({"mention_24h": 0})
    )
