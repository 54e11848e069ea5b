"""Replay a stored log through a streaming job to rebuild its tables or test it on historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.ordered import with_row_index
from quoteloom.runtime import materialize, scratch_path
from quoteloom.sources.files import Folder
from quoteloom.streaming.job import StreamJob


def compute_equal_range_bounds(
    log: DataFrame, id_column: str, num_batches: int
) -> list[int]:
    """Return the boundary IDs that split ``log`` into batches with equal-width ID ranges."""
    min_id, max_id = log.agg(F.min(id_column), F.max(id_column)).collect()[0]
    return (
        []
        if min_id is None
        else [
            min_id + (max_id - min_id) * i // num_batches for i in range(1, num_batches)
        ]
    )


def compute_equal_count_bounds(
    log: DataFrame, id_column: str, num_batches: int
) -> list[int]:
    """Return the boundary IDs that assign the ``i``-th of ``n`` distinct IDs to batch ``num_batches * i // n``."""
    ids = materialize(log.select(id_column, F.lit(0).alias("log")).distinct())
    id_count = ids.count()
    start_offsets = [
        -(-id_count * batch_index // num_batches)
        for batch_index in range(1, num_batches)
    ]
    boundary_rows = with_row_index(ids, ["log"], [id_column]).where(
        F.col("place").isin(start_offsets)
    )
    id_by_offset = dict(boundary_rows.select("place", id_column).collect())
    return [id_by_offset[offset] for offset in start_offsets if offset in id_by_offset]


class LogReplay:
    """Stages ``log`` in scratch space, split at the IDs in ``bounds``, and moves it to ``inbox`` batch by batch."""

    def __init__(self, log: DataFrame, id_column: str, bounds: Sequence[int]):
        self.deliveries = len(bounds) + 1
        self._folder = Folder(
            log.sparkSession, scratch_path(log.sparkSession, "replay")
        )
        self._no_rows = log.limit(0)
        self.inbox = f"{self._folder.path}/inbox"
        batch_index = sum(
            ((F.col(id_column) >= bound).cast("int") for bound in bounds), F.lit(0)
        )
        log.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            f"{self._folder.path}/waiting"
        )

    def deliver(self, batch_index: int) -> None:
        """Move one batch to ``inbox``. If it has no rows, write an empty file so a micro-batch still runs."""
        if self._folder.has(f"waiting/delivery={batch_index}"):
            self._folder.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
        else:
            self._no_rows.write.parquet(f"{self.inbox}/{batch_index}")


def replay(job: StreamJob, *logs: LogReplay) -> DataFrame:
    """Run each staged batch through ``job`` in order and return the job's result.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    for batch_index in range(max(log.deliveries for log in logs)):
        for log in logs:
            log.deliver(batch_index)
        job.start(*[log.inbox for log in logs], flush_seconds=None).awaitTermination()
    return job.result()
