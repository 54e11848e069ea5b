"""Import historical data into the warehouse and derive clean tables from the stored data."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.analytics import sketches
from quoteloom.functions.numbers import any_of, zero_if_null, is_non_constant
from quoteloom.operators import bars
from quoteloom.operators.latest import latest_per_key
from quoteloom.runtime import run_concurrently, materialize
from quoteloom.schemas import BLEND_COLUMNS, SECOND_KEY
from quoteloom.sources import edits
from quoteloom.sources.table import Table
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Floating-point sums are order-dependent, so volume totals are compared with this relative tolerance.
_VOLUME_TOLERANCE = 1e-9


class VolumeMismatchError(RuntimeError):
    """Raised when compaction would change a symbol's total volume. The result is not written."""


def import_history(table: Table, df: DataFrame) -> int:
    """Load externally collected rows into an empty table.

    Generates ``row_id`` if the table has that column and the input does not. Other missing columns are null.
    """
    if table.slices():
        raise ValueError(f"{table.path} already holds rows")
    if "row_id" in table.schema.names and "row_id" not in df.columns:
        df = edits.with_row_ids(df, table, df.columns)
    return table.append(table.read().unionByName(df, allowMissingColumns=True))


def compact_bars(warehouse: Warehouse, stored_bars: DataFrame) -> int:
    """Rebuild ``compact_bars`` by merging the partial bars left in ``stored_bars`` by flushes and late trades."""
    compacted_df = materialize(
        bars.merge_fragments(stored_bars, written_order="row_id")
    )
    check_volume(stored_bars, compacted_df)
    return warehouse.compact_bars.replace_all(compacted_df)


def check_volume(before_df: DataFrame, after_df: DataFrame) -> None:
    """Raise :class:`VolumeMismatchError` if any symbol's total volume differs between the two DataFrames."""
    signed_volumes = before_df.select("company", "volume").union(
        after_df.select("company", -F.col("volume"))
    )
    totals = signed_volumes.groupBy("company").agg(
        F.sum("volume").alias("lost"), F.sum(F.abs("volume")).alias("scale")
    )
    mismatches = totals.where(F.abs("lost") > F.col("scale") * _VOLUME_TOLERANCE)
    count, example_symbol = mismatches.agg(F.count("*"), F.min("company")).collect()[0]
    if count:
        raise VolumeMismatchError(
            f"The total volume of {count} symbols would change, for example {example_symbol}"
        )


def validate_bars(warehouse: Warehouse, stored_bars: DataFrame) -> tuple[int, int]:
    """Split ``stored_bars`` into ``clean_bars`` and ``suspect_bars``, and return the row count of each."""
    suspect_df = materialize(bars.suspect_bars(stored_bars))
    clean_count, suspect_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.clean_bars.replace_all(
            stored_bars.join(suspect_df.select("row_id"), "row_id", "left_anti")
        ),
        lambda: warehouse.suspect_bars.replace_all(suspect_df),
    )
    log.info("Bars: %d clean, %d suspect", clean_count, suspect_count)
    return clean_count, suspect_count


def deduplicate_sentiments(warehouse: Warehouse, sentiments: DataFrame) -> int:
    """Rebuild ``clean_sentiments`` with the most recently written row for each symbol and timestamp.

    ``copies`` is the number of input rows with that key, and ``conflicting`` flags whether their values differ.
    """

    def has_conflicting_values(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return is_partly_null | is_non_constant(zero_if_null(col_name))

    deduplicated_df = latest_per_key(
        sentiments.select("row_id", *SECOND_KEY, *BLEND_COLUMNS),
        SECOND_KEY,
        "row_id",
        F.count("*").alias("copies"),
        any_of(map(has_conflicting_values, BLEND_COLUMNS)).alias("conflicting"),
    )
    return warehouse.clean_sentiments.replace_all(deduplicated_df)


def update_coverage_sketches(warehouse: Warehouse, stored_bars: DataFrame) -> None:
    """Upsert a coverage sketch for each day in ``stored_bars``, which must contain all bars for those days."""
    edits.upsert(
        warehouse.coverage_sketches,
        materialize(sketches.build_daily_coverage_sketches(stored_bars)),
        ["utc_day"],
    )
