"""Quarantine handling and load reporting shared by the candle and sentiment jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import zero_if_null
from quoteloom.runtime import materialize_with_metrics
from quoteloom.sources.edits import ChangeCounts, upsert
from quoteloom.sources.table import Table


class RejectedInputError(ValueError):
    """Raised when rows are rejected with ``fail_on_reject`` set. They are quarantined; nothing else is modified."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of input rows ``read`` and ``rejected``, and of target table rows ``deleted`` and ``written``."""

    read: int = 0
    rejected: int = 0
    deleted: int = 0
    written: int = 0

    def after(self, change_counts: ChangeCounts) -> LoadReport:
        return LoadReport(
            self.read, self.rejected, change_counts.deleted, change_counts.inserted
        )


def quarantine_rejected_rows(
    quarantine_table: Table,
    df: DataFrame,
    is_rejected: Column,
    id_column: str,
    fail_on_reject: bool = False,
    stands_for: Column | int = 1,
) -> tuple[DataFrame, LoadReport]:
    """Materialize ``df`` and upsert its rejected rows into the quarantine table, so reruns are idempotent.

    Returns all rows and a load report. ``stands_for`` is the number of input rows that each row contributes
    to the ``read`` count.
    """
    df, metrics = materialize_with_metrics(
        df,
        read=zero_if_null(F.sum(F.lit(stands_for))),
        rejected=F.count_if(is_rejected),
    )
    report = LoadReport(**metrics)
    if report.rejected:
        upsert(quarantine_table, df.where(is_rejected), [id_column])
        if fail_on_reject:
            raise RejectedInputError(
                f"{report.rejected} of {report.read} rows were rejected; see {quarantine_table.path}"
            )
    return df, report
