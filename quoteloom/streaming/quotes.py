"""Streaming jobs that track each symbol's latest price."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.numbers import floor_div
from quoteloom.functions.times import DAY, HOUR, MILLIS_PER_SECOND
from quoteloom.operators.latest import latest_per_key
from quoteloom.operators.ordered import preceding_value, with_preceding
from quoteloom.operators.trades import ARRIVAL_ORDER
from quoteloom.runtime import materialize
from quoteloom.schemas import DOUBLE, INT, LONG, STRING, columns
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import hour_partition
from quoteloom.streaming.intake import TradeStream, append_micro_batch

_QUOTE_COLUMNS = ["trade_ms", *ARRIVAL_ORDER, "price"]
_QUOTE_SCHEMA = columns(
    company=STRING,
    trade_ms=LONG,
    msg_seq=LONG,
    list_index=INT,
    price=DOUBLE,
    prior_close=DOUBLE,
    trades=LONG,
)
_LAST_PRICE_SCHEMA = columns(company=STRING, msg_seq=LONG, list_index=INT, price=DOUBLE)
_ALERT_SCHEMA = columns(
    msg_seq=LONG,
    list_index=INT,
    company=STRING,
    trade_ms=LONG,
    price=DOUBLE,
    previous_price=DOUBLE,
    price_ratio=DOUBLE,
)


class LatestQuotes(TradeStream):
    """Maintains each symbol's latest trade by event time, trade count and price relative to the prior close.

    ``closes`` returns the daily closes (``company``, ``utc_day``, ``c``). The cached closes are refreshed
    every ``refresh_seconds`` so that a long-running stream picks up newly loaded data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        symbols: Symbols,
        closes: Callable[[], DataFrame],
        refresh_seconds: float = HOUR,
    ):
        super().__init__(spark, path, symbols)
        self.quotes = self.add_totals("quotes", _QUOTE_SCHEMA, self._fold)
        self._closes = closes
        self._refresh_seconds = refresh_seconds
        self._last_closes: DataFrame | None = None
        self._refreshed_at = -math.inf

    def update(self, trades: DataFrame, batch_id: int) -> None:
        latest_quotes = self._fold(
            trades.select("company", *_QUOTE_COLUMNS, F.lit(1).alias("trades"))
        )
        self.quotes.add(self._with_prior_close(latest_quotes), batch_id)

    @staticmethod
    def _fold(quotes: DataFrame) -> DataFrame:
        latest_quote = F.max(F.struct(*quotes.drop("company", "trades").columns)).alias(
            "last"
        )
        merged = quotes.groupBy("company").agg(
            latest_quote, F.sum("trades").alias("trades")
        )
        return merged.select("company", "last.*", "trades")

    def _with_prior_close(self, quotes: DataFrame) -> DataFrame:
        """Add ``prior_close``. The cached latest close nearly always applies, so history lookups are rare."""
        if time.monotonic() - self._refreshed_at >= self._refresh_seconds:
            first_day = F.min("close_day").alias("first_day")
            self._last_closes = materialize(
                latest_per_key(self._history(), ["company"], "close_day", first_day)
            )
            self._refreshed_at = time.monotonic()

        trade_day = floor_div("trade_ms", DAY * MILLIS_PER_SECOND)
        is_prior = F.col("close_day") < trade_day
        needs_lookup = F.coalesce(
            ~is_prior & (F.col("first_day") < trade_day), F.lit(False)
        )
        joined = materialize(quotes.join(self._last_closes, "company", "left"))
        resolved = joined.where(~needs_lookup).select(
            *quotes.columns, F.when(is_prior, F.col("c")).alias("prior_close")
        )
        unresolved = joined.where(needs_lookup).select(*quotes.columns)
        if unresolved.isEmpty():
            return resolved
        closes_by_quote = unresolved.join(self._history(), "company", "left").groupBy(
            *quotes.columns
        )
        return materialize(
            resolved.union(
                closes_by_quote.agg(F.max_by("c", F.when(is_prior, F.col("close_day"))))
            )
        )

    def _history(self) -> DataFrame:
        return self._closes().select(
            "company", F.unix_date("utc_day").alias("close_day"), "c"
        )

    def result(self) -> DataFrame:
        close_ratio = (F.col("price") / F.col("prior_close")).alias("close_ratio")
        return self.quotes.read().select(
            "company", "price", "trade_ms", "trades", "prior_close", close_ratio
        )


class PriceJumpAlerts(TradeStream):
    """Appends an alert when the ratio of a trade's price to the symbol's previous price is outside ``band``.

    Trades without a positive price are ignored. Input files must arrive in message order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        symbols: Symbols,
        band: tuple[float, float] = (0.95, 1.05),
    ):
        super().__init__(spark, path, symbols)
        self.band = band
        self.alerts = self.add_table(
            "alerts",
            _ALERT_SCHEMA,
            hour_partition(floor_div("trade_ms", MILLIS_PER_SECOND)),
        )
        self.last_prices = self.add_totals(
            "last_prices", _LAST_PRICE_SCHEMA, self._fold
        )

    def update(self, trades: DataFrame, batch_id: int) -> None:
        valid_trades = trades.where(F.col("price") > 0).select(
            *_LAST_PRICE_SCHEMA.names, "trade_ms"
        )
        # Prices are committed after alerts, so a retried batch is never compared against its own stored prices.
        if self.last_prices.holds_batch(batch_id) or valid_trades.isEmpty():
            return
        price_series = valid_trades.unionByName(
            self.last_prices.read(), allowMissingColumns=True
        )
        jumps = (
            with_preceding(
                price_series,
                ["company"],
                ARRIVAL_ORDER,
                previous_price=preceding_value("price"),
            )
            .withColumn("price_ratio", F.col("price") / F.col("previous_price"))
            .where(
                F.col("trade_ms").isNotNull()
                & ~F.col("price_ratio").between(*self.band)
            )
        )
        append_micro_batch(self.alerts, materialize(jumps), batch_id)
        self.last_prices.add(valid_trades, batch_id)

    @staticmethod
    def _fold(prices: DataFrame) -> DataFrame:
        latest_price = F.max(F.struct(*ARRIVAL_ORDER, "price")).alias("last")
        return prices.groupBy("company").agg(latest_price).select("company", "last.*")

    def result(self) -> DataFrame:
        return self.alerts.read()
