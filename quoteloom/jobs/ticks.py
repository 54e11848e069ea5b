"""Explode a log of feed messages into a table with one row per trade."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quoteloom.functions.payloads import clear_valid_payloads
from quoteloom.jobs.loading import LoadReport, quarantine_rejected_rows
from quoteloom.operators import trades
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_messages(
    warehouse: Warehouse, messages: DataFrame
) -> tuple[DataFrame, LoadReport]:
    """Deduplicate and validate messages, and quarantine rejects. Returns all of them with a load report."""
    validated_df = clear_valid_payloads(
        trades.judge_messages(deduplicate_by_id(messages, "msg_seq")),
        trades.is_rejected(),
    )
    return quarantine_rejected_rows(
        warehouse.rejected_messages, validated_df, trades.is_rejected(), "msg_seq"
    )


def run(warehouse: Warehouse, messages: DataFrame, symbols: Symbols) -> LoadReport:
    """Append the tracked symbols' trades to ``ticks``, skipping any already loaded by an earlier run."""
    validated_df, validation_report = validate_messages(warehouse, messages)
    table = warehouse.ticks
    ticks = symbols.keep(trades.explode_trades(validated_df))
    stored_df = table.read(table.slices_touched_by(ticks))
    written_count = table.append(
        ticks.join(stored_df, trades.ARRIVAL_ORDER, "left_anti")
    )
    report = LoadReport(
        validation_report.read, validation_report.rejected, written=written_count
    )
    log.info("Ticks: %s", report)
    return report
