"""Streaming trade aggregations: one-second bars, minute candles, sliding VWAP and trade bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.functions.numbers import floor_div, floor_to, divide_if_positive
from quoteloom.functions.times import MILLIS_PER_SECOND, MINUTE
from quoteloom.operators.bars import merge_fragments, aggregate_second_bars, turnover
from quoteloom.operators.ordered import preceding_window
from quoteloom.operators.trades import ARRIVAL_ORDER, is_on_time
from quoteloom.runtime import run_concurrently
from quoteloom.schemas import DOUBLE, INT, LONG, STRING, columns
from quoteloom.sources.edits import with_row_ids
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import hour_partition
from quoteloom.sources.warehouse import bar_table
from quoteloom.streaming.intake import TradeStream, append_micro_batch

_PRICE_POINT_SCHEMA = columns(trade_ms=LONG, msg_seq=LONG, list_index=INT, price=DOUBLE)
_CANDLE_SCHEMA = columns(
    company=STRING,
    minute_start=LONG,
    opening=_PRICE_POINT_SCHEMA,
    closing=_PRICE_POINT_SCHEMA,
    h=DOUBLE,
    l=DOUBLE,
    v=DOUBLE,
    trades=LONG,
)
_VWAP_WINDOW_SCHEMA = columns(
    company=STRING, window_start=LONG, trades=LONG, volume=DOUBLE, turnover=DOUBLE
)
_BURST_SCHEMA = columns(
    company=STRING,
    start_ms=LONG,
    end_ms=LONG,
    trades=LONG,
    volume=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
)


class SecondBars(TradeStream):
    """Appends one-second bars for each micro-batch, recording the batch ID as ``push_count``.

    Late trades are never dropped: if their second was already written, they form an additional bar
    containing only the new volume.
    """

    def __init__(self, spark: SparkSession, path: str, symbols: Symbols):
        super().__init__(spark, path, symbols)
        self.bars = self.tables["bars"] = bar_table(spark, self.path)

    def update(self, trades: DataFrame, batch_id: int) -> None:
        append_micro_batch(
            self.bars,
            trades.withColumn("push_count", F.lit(batch_id)),
            batch_id,
            self._to_bars,
        )

    def _to_bars(self, trades: DataFrame) -> DataFrame:
        return with_row_ids(
            aggregate_second_bars(trades, "push_count"), self.bars, schemas.SECOND_KEY
        )

    def result(self) -> DataFrame:
        """Return one merged bar per symbol and second. ``flushes`` counts the contributing micro-batches."""
        merged = merge_fragments(self.bars.read(), written_order="push_count")
        return merged.withColumnRenamed("fragments", "flushes")


class MinuteCandles(TradeStream):
    """Maintains minute candles by event time. Trades that fail ``is_on_time`` go to ``untimely_trades`` instead."""

    def __init__(self, spark: SparkSession, path: str, symbols: Symbols):
        super().__init__(spark, path, symbols)
        self.candles = self.add_totals(
            "candles", _CANDLE_SCHEMA, self._fold, hour_partition("minute_start")
        )
        arrival_hour = hour_partition(floor_div("received_ms", MILLIS_PER_SECOND))
        self.untimely_trades = self.add_table(
            "untimely_trades", schemas.TICKS, arrival_hour
        )

    def update(self, trades: DataFrame, batch_id: int) -> None:
        price_point = F.struct("trade_ms", *ARRIVAL_ORDER, "price")
        partials = trades.where(is_on_time()).select(
            "company",
            floor_to("seconds_timestamp", MINUTE).alias("minute_start"),
            price_point.alias("opening"),
            price_point.alias("closing"),
            F.col("price").alias("h"),
            F.col("price").alias("l"),
            F.col("volume").alias("v"),
            F.lit(1).alias("trades"),
        )
        run_concurrently(
            self.spark,
            lambda: self.candles.add(partials, batch_id),
            lambda: append_micro_batch(
                self.untimely_trades, trades.where(~is_on_time()), batch_id
            ),
        )

    @staticmethod
    def _fold(candles: DataFrame) -> DataFrame:
        return candles.groupBy("company", "minute_start").agg(
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.max("h").alias("h"),
            F.min("l").alias("l"),
            F.sum("v").alias("v"),
            F.sum("trades").alias("trades"),
        )

    def result(self) -> DataFrame:
        open_price = F.col("opening.price").alias("o")
        close_price = F.col("closing.price").alias("c")
        return self.candles.read().select(
            "company", "minute_start", open_price, "h", "l", close_price, "v", "trades"
        )


class SlidingVwap(TradeStream):
    """Maintains volume and VWAP over windows that slide by one minute. Late trades update past windows."""

    def __init__(
        self, spark: SparkSession, path: str, symbols: Symbols, window_minutes: int = 5
    ):
        super().__init__(spark, path, symbols)
        self.window_minutes = window_minutes
        self.windows = self.add_totals(
            "windows", _VWAP_WINDOW_SCHEMA, self._fold, hour_partition("window_start")
        )

    def update(self, trades: DataFrame, batch_id: int) -> None:
        minute_start = floor_to("seconds_timestamp", MINUTE).alias("window_start")
        minute_totals = self._fold(
            trades.select(
                "company",
                minute_start,
                F.lit(1).alias("trades"),
                "volume",
                turnover().alias("turnover"),
            )
        )
        window_starts = F.array(
            *[
                F.col("window_start") - offset * MINUTE
                for offset in range(self.window_minutes)
            ]
        )
        self.windows.add(
            minute_totals.withColumn("window_start", F.explode(window_starts)), batch_id
        )

    @staticmethod
    def _fold(windows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("trades", "volume", "turnover")]
        return windows.groupBy("company", "window_start").agg(*sums)

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .withColumn("vwap", divide_if_positive("turnover", "volume"))
            .drop("turnover")
        )


class TradeBursts(TradeStream):
    """Sessionizes each symbol's on-time trades into bursts separated by gaps longer than ``quiet_ms``.

    Open bursts are also stored. A subsequent trade can extend a burst or merge two bursts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        symbols: Symbols,
        quiet_ms: int = MINUTE * MILLIS_PER_SECOND,
    ):
        super().__init__(spark, path, symbols)
        self.quiet_ms = quiet_ms
        self.bursts = self.add_totals(
            "bursts",
            _BURST_SCHEMA,
            self._join_up,
            hour_partition(floor_div("end_ms", MILLIS_PER_SECOND)),
        )

    def update(self, trades: DataFrame, batch_id: int) -> None:
        partials = trades.where(is_on_time()).select(
            "company",
            F.col("trade_ms").alias("start_ms"),
            F.col("trade_ms").alias("end_ms"),
            F.lit(1).alias("trades"),
            "volume",
            F.col("price").alias("high"),
            F.col("price").alias("low"),
        )
        self.bursts.add(partials, batch_id)

    def _join_up(self, partials: DataFrame) -> DataFrame:
        # Rows starting in the same quiet_ms bucket always belong to one burst. Pre-aggregate them so that
        # the window below processes one row per bucket instead of one per trade.
        buckets = self._fold(
            partials.withColumn("burst", floor_div("start_ms", self.quiet_ms))
        )
        order_by = ["start_ms", "end_ms"]
        gap_ms = F.col("start_ms") - F.max("end_ms").over(
            preceding_window(["company"], order_by)
        )
        flagged = buckets.withColumn("after_pause", gap_ms > self.quiet_ms)
        burst_id = F.count_if("after_pause").over(
            Window.partitionBy("company").orderBy(*order_by)
        )
        return self._fold(flagged.withColumn("burst", burst_id))

    @staticmethod
    def _fold(partials: DataFrame) -> DataFrame:
        merged = partials.groupBy("company", "burst").agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        return merged.drop("burst")

    def result(self) -> DataFrame:
        return self.bursts.read()
