"""Base class for streaming jobs.

Jobs keep state in their own tables rather than in Spark's state store. A watermark could bound the state
store only by dropping late data, and trades can arrive hours late and sentiment a day late. Instead, each
micro-batch is aggregated independently, which also mitigates skew by spreading a hot symbol across all tasks.
The partial aggregates are appended and merged on read. Each table records its last committed batch ID, so
retrying a batch after a failure is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quoteloom.operators.trades import FLUSH_SECONDS
from quoteloom.runtime import configure_session
from quoteloom.sources.landed import stream_files
from quoteloom.sources.table import Table
from quoteloom.streaming.totals import PartialAggregateTable


class StreamJob(ABC):
    """A streaming job with its ``tables`` and checkpoint under ``path``. Restarts resume from the checkpoint."""

    feeds: tuple[StructType, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.tables: dict[str, Table] = {}

    def start(
        self,
        *input_paths: str,
        flush_seconds: int | None = FLUSH_SECONDS,
        file_format: str = "parquet",
        **options: str,
    ) -> StreamingQuery:
        """Stream files from ``input_paths``, one folder per feed, triggering every ``flush_seconds``.

        With ``flush_seconds=None``, the query processes all available files and then stops. ``options`` are
        passed to the file source, e.g. ``maxBytesPerTrigger`` to split a backlog into smaller batches.
        """
        streams = [
            stream_files(self.spark, input_path, schema, file_format, **options)
            for input_path, schema in zip(input_paths, self.feeds, strict=True)
        ]
        writer = self.combine(*streams).writeStream.option(
            "checkpointLocation", f"{self.path}/progress"
        )
        if flush_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{flush_seconds} seconds")
        return writer.foreachBatch(self.process).start()

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the input feeds into one stream. The default implementation expects a single feed."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def add_table(
        self,
        name: str,
        schema: StructType,
        slice_by: Column,
        id_column: str | None = None,
    ) -> Table:
        self.tables[name] = Table(
            self.spark, f"{self.path}/{name}", schema, slice_by, id_column
        )
        return self.tables[name]

    def add_totals(
        self,
        name: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        slice_by: Column | None = None,
    ) -> PartialAggregateTable:
        table = self.tables[name] = PartialAggregateTable(
            self.spark, f"{self.path}/{name}", schema, merge_fn, slice_by
        )
        return table
