"""Shared ingestion for trade streams: deduplicate messages and quarantine invalid ones."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.functions.payloads import clear_valid_payloads
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.operators.trades import is_rejected, judge_messages, explode_trades
from quoteloom.runtime import Action, run_concurrently, materialize
from quoteloom.schemas import LONG, TIMESTAMP
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import Table, hour_partition
from quoteloom.streaming.job import StreamJob

_SEEN_MESSAGE_SCHEMA = schemas.columns(
    msg_seq=LONG, received_at=TIMESTAMP, batch_id=LONG
)


def append_micro_batch(
    table: Table,
    df: DataFrame,
    batch_id: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append ``transform(df)`` unless ``df`` is empty, then compact fragmented partitions outside this write."""
    if not df.isEmpty() and table.append(transform(df), batch_id):
        table.merge_small_files()


class MessageIngestor:
    """Quarantines rejected messages and records processed sequence numbers to detect redeliveries."""

    def __init__(self, job: StreamJob, symbols: Symbols):
        self._symbols = symbols
        arrival_hour = hour_partition(F.unix_seconds("received_at"))
        self.receipts = job.add_table(
            "receipts", _SEEN_MESSAGE_SCHEMA, arrival_hour, id_column="msg_seq"
        )
        self.rejected = job.add_table(
            "rejected_messages", schemas.REJECTED_MESSAGES, arrival_hour
        )

    def take(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list[Action]]:
        """Return the batch's new trades for tracked symbols, along with deferred writes.

        The writes record rejected and processed messages, and may run in any order.
        """
        validated = materialize(
            clear_valid_payloads(
                judge_messages(self._unseen(batch, batch_id)), is_rejected()
            )
        )
        return self._symbols.keep(explode_trades(validated)), [
            lambda: append_micro_batch(
                self.rejected, validated.where(is_rejected()), batch_id
            ),
            lambda: append_micro_batch(
                self.receipts,
                validated.withColumn("batch_id", F.lit(batch_id)),
                batch_id,
            ),
        ]

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages within the batch and against all earlier batches, regardless of age.

        Only a ``msg_seq`` at or below the high-water mark can be a redelivery, and a duplicate keeps its
        original arrival time. Only those hourly partitions of ``receipts`` are read; an in-order feed reads none.
        """
        messages = deduplicate_by_id(batch, "msg_seq")
        max_seq = self.receipts.last_id()
        if max_seq is None:
            return messages
        partitions = self.receipts.slices_touched_by(
            batch.where(F.col("msg_seq") <= max_seq)
        )
        processed = self.receipts.read(partitions).where(F.col("batch_id") < batch_id)
        return messages.join(processed, "msg_seq", "left_anti")


class TradeStream(StreamJob):
    """Base class for jobs that consume only the trade feed."""

    feeds = (schemas.MESSAGES,)

    def __init__(self, spark: SparkSession, path: str, symbols: Symbols):
        super().__init__(spark, path)
        self.messages = MessageIngestor(self, symbols)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        trades, pending_writes = self.messages.take(batch, batch_id)
        run_concurrently(
            self.spark, lambda: self.update(trades, batch_id), *pending_writes
        )

    @abstractmethod
    def update(self, trades: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch's new trades to the job's tables."""
