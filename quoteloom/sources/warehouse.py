"""Table definitions under a single warehouse root. Batch tables are partitioned by UTC day."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.functions.numbers import floor_div
from quoteloom.functions.times import DAY, MILLIS_PER_SECOND, to_epoch_day
from quoteloom.runtime import configure_session
from quoteloom.sources.table import Table, hour_partition


def bar_table(spark: SparkSession, stream_path: str) -> Table:
    """Return the bars table for the stream at ``stream_path``."""
    return Table(
        spark,
        f"{stream_path}/bars",
        schemas.STORED_BARS,
        hour_partition("seconds_timestamp"),
        "row_id",
    )


class Warehouse:
    """Catalog of warehouse tables. Each table is created on first write and reads as empty until then."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")

    def _table(self, name: str, schema: StructType, partition_day: Column) -> Table:
        id_column = "row_id" if "row_id" in schema.names else None
        return Table(
            self.spark, f"{self.path}/{name}", schema, partition_day, id_column
        )

    def stream_path(self, name: str) -> str:
        """Return the base path for a streaming job's tables and checkpoint."""
        return f"{self.path}/streams/{name}"

    @cached_property
    def raw_prices(self) -> Table:
        """Raw candles as ingested."""
        return self._table(
            "raw_prices", schemas.RAW_PRICES, to_epoch_day("day_timestamp")
        )

    @cached_property
    def daily_prices(self) -> Table:
        """One complete candle per symbol and day, with change metrics."""
        return self._table(
            "daily_prices", schemas.DAILY_PRICES, to_epoch_day("day_timestamp")
        )

    @cached_property
    def incomplete_prices(self) -> Table:
        """Quarantined raw candles, excluded from ``daily_prices`` because a measure is null."""
        return self._table(
            "incomplete_prices", schemas.RAW_PRICES, to_epoch_day("day_timestamp")
        )

    @cached_property
    def price_versions(self) -> Table:
        """Every distinct version of each candle."""
        return self._table(
            "price_versions", schemas.PRICE_VERSIONS, to_epoch_day("day_timestamp")
        )

    @cached_property
    def rejected_candles(self) -> Table:
        """Quarantined candle responses with their rejection reasons."""
        return self._table(
            "rejected_candles", schemas.REJECTED_RESPONSES, F.unix_date("ds")
        )

    @cached_property
    def day_commits(self) -> Table:
        """The latest status of each day's atomic load."""
        return self._table("day_commits", schemas.DAY_COMMITS, F.unix_date("ds"))

    @cached_property
    def sentiments(self) -> Table:
        """The blended sentiment series."""
        return self._table(
            "sentiments", schemas.SENTIMENTS, to_epoch_day("seconds_timestamp")
        )

    @cached_property
    def clean_sentiments(self) -> Table:
        """One sentiment row per symbol and timestamp."""
        return self._table(
            "clean_sentiments",
            schemas.CLEAN_SENTIMENTS,
            to_epoch_day("seconds_timestamp"),
        )

    @cached_property
    def rejected_sentiments(self) -> Table:
        """Quarantined sentiment responses with their rejection reasons."""
        return self._table(
            "rejected_sentiments", schemas.REJECTED_RESPONSES, F.unix_date("ds")
        )

    @cached_property
    def ticks(self) -> Table:
        """Individual trades, partitioned by arrival day."""
        return self._table(
            "ticks", schemas.TICKS, floor_div("received_ms", DAY * MILLIS_PER_SECOND)
        )

    @cached_property
    def rejected_messages(self) -> Table:
        """Quarantined feed messages with their rejection reasons."""
        arrival_day = to_epoch_day(F.unix_seconds("received_at"))
        return self._table("rejected_messages", schemas.REJECTED_MESSAGES, arrival_day)

    @cached_property
    def bars(self) -> Table:
        """One-second bars appended per micro-batch by the ``second-bars`` stream."""
        return bar_table(self.spark, self.stream_path("second-bars"))

    @cached_property
    def compact_bars(self) -> Table:
        """One bar per symbol and second."""
        return self._table(
            "compact_bars", schemas.COMPACT_BARS, to_epoch_day("seconds_timestamp")
        )

    @cached_property
    def clean_bars(self) -> Table:
        """Bars that passed price validation."""
        return self._table(
            "clean_bars", schemas.STORED_BARS, to_epoch_day("seconds_timestamp")
        )

    @cached_property
    def suspect_bars(self) -> Table:
        """Quarantined bars whose price is missing or is an outlier relative to neighbouring bars."""
        return self._table(
            "suspect_bars", schemas.SUSPECT_BARS, to_epoch_day("seconds_timestamp")
        )

    @cached_property
    def coverage_sketches(self) -> Table:
        """One fixed-size sketch of each day's bars."""
        return self._table(
            "coverage_sketches", schemas.COVERAGE_SKETCHES, F.unix_date("utc_day")
        )
