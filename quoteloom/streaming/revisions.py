"""Streaming upserts of candle revisions into a price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.functions.times import to_epoch_day
from quoteloom.operators.prices import latest_candles
from quoteloom.schemas import DAY_KEY, MEASURES
from quoteloom.sources.edits import merge
from quoteloom.streaming.job import StreamJob


class RevisionMerge(StreamJob):
    """Keeps the candle with the highest ``revision_id`` per symbol and day, regardless of arrival order."""

    feeds = (schemas.REVISIONS,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.prices = self.add_table(
            "prices", schemas.REVISED_PRICES, to_epoch_day("day_timestamp")
        )

    def seed(self, raw_prices: DataFrame) -> None:
        """Initialize the table from the latest raw candles if it is empty."""
        if not self.prices.slices():
            self.prices.append(
                latest_candles(raw_prices).withColumn(
                    "revision_id", F.lit(None).cast("long")
                )
            )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge(self.prices, batch, self._newest, batch_id)

    @staticmethod
    def _newest(candles: DataFrame) -> DataFrame:
        """Return each candle's latest revision. Nulls sort first, so any revision supersedes an unrevised candle."""
        latest_revision = F.max(F.struct("revision_id", *MEASURES)).alias("newest")
        return (
            candles.groupBy(*DAY_KEY).agg(latest_revision).select(*DAY_KEY, "newest.*")
        )

    def result(self) -> DataFrame:
        return self.prices.read()
