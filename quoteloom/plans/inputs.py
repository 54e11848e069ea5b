"""Input tables in a data directory, and the cleaned views used by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.jobs.maintenance import import_history
from quoteloom.operators import bars, prices, requests, sentiment, trades
from quoteloom.runtime import configure_session, scratch_path
from quoteloom.sources.landed import read_files
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.warehouse import Warehouse

TABLES = {
    "tracked_symbols": schemas.SYMBOLS,
    "candle_responses": schemas.RESPONSES,
    "sentiment_responses": schemas.RESPONSES,
    "trade_messages": schemas.MESSAGES,
    "raw_daily_prices": schemas.RAW_PRICES,
    "price_revisions": schemas.REVISIONS,
    "stored_sentiments": schemas.STORED_SENTIMENTS,
    "stored_bars": schemas.STORED_BARS,
    "imported_daily_prices": schemas.RAW_PRICES,
}


class Inputs:
    """Reader for a data directory containing each of ``TABLES`` as a ``<table>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return read_files(self.spark, self.path(table), TABLES[table])

    @cached_property
    def symbols(self) -> Symbols:
        return Symbols(self["tracked_symbols"], unique=True)

    @property
    def closes(self) -> DataFrame:
        return prices.closes(self["raw_daily_prices"])

    @property
    def returns(self) -> DataFrame:
        return prices.returns(self.closes)

    @property
    def sentiments(self) -> DataFrame:
        return sentiment.latest_mention_counts(self["stored_sentiments"])

    @property
    def bars(self) -> DataFrame:
        return bars.filter_priced_bars(self["stored_bars"])

    @property
    def trades(self) -> DataFrame:
        return trades.tracked_trades(self["trade_messages"], self.symbols)

    def latest(self, table: str) -> DataFrame:
        """Return the latest response per request in ``table``, for tracked symbols only."""
        return requests.latest_responses(self[table], self.symbols)

    def warehouse(self, **copies: str) -> Warehouse:
        """Create a temporary warehouse. ``copies`` maps each target table to the input table to seed it from."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark, "warehouse"))
        for table, source in copies.items():
            import_history(getattr(warehouse, table), self[source])
        return warehouse
