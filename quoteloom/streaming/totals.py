"""Incremental aggregates that are appended per micro-batch and merged on read."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.sources.table import Table


class PartialAggregateTable(Table):
    """A merge-on-read table of partial aggregates. ``merge_fn`` must be associative and commutative.

    Each micro-batch appends only its own partial aggregates. A fragmented partition is compacted once the
    stream stops writing to it. Without ``slice_by``, the single partition is compacted whenever it is fragmented.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        slice_by: Column | None = None,
    ):
        super().__init__(
            spark, path, schema, F.lit(0) if slice_by is None else slice_by
        )
        self._fold = merge_fn
        self._has_one_slice = slice_by is None

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self._fold(super().read(partitions)).select(*self.schema.names)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's partial aggregates, unless the batch is empty or already committed."""
        if not df.isEmpty() and self.append(self._fold(df), batch_id):
            self.merge_small_files(self._fold, even_current=self._has_one_slice)
