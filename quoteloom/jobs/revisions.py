"""Apply a batch of refetched candles to the price tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import to_iso_date
from quoteloom.operators import prices
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.runtime import materialize
from quoteloom.schemas import DAY_KEY
from quoteloom.sources import edits
from quoteloom.sources.table import Table
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of candles updated and inserted by an upsert."""

    updated: int
    inserted: int


def _to_raw_rows(revisions: DataFrame, raw_table: Table) -> DataFrame:
    """Deduplicate revisions and assign ``row_id`` values that increase with ``revision_id``."""
    return materialize(
        edits.with_row_ids(
            deduplicate_by_id(revisions, "revision_id"),
            raw_table,
            ["revision_id"],
            rising=True,
        )
    )


def append(warehouse: Warehouse, revisions: DataFrame) -> int:
    """Append the revisions as the latest raw candles for their days. Superseded rows are retained."""
    return warehouse.raw_prices.append(_to_raw_rows(revisions, warehouse.raw_prices))


def replace_by_key_sets(
    warehouse: Warehouse, revisions: DataFrame
) -> edits.ChangeCounts:
    """Replace raw candles for every combination of the batch's symbols and days, even pairs not in the batch."""
    change_counts = edits.replace_key_sets(
        warehouse.raw_prices, _to_raw_rows(revisions, warehouse.raw_prices)
    )
    log.info("Raw prices: %s", change_counts)
    return change_counts


def upsert(warehouse: Warehouse, revisions: DataFrame) -> MergeReport:
    """Upsert the latest revision for each symbol and day into the raw table. Nulls overwrite existing values."""
    raw_table = warehouse.raw_prices
    latest_df = materialize(
        edits.with_row_ids(prices.latest_revisions(revisions), raw_table, DAY_KEY)
    )
    stored_keys = (
        raw_table.read(raw_table.slices_touched_by(latest_df))
        .select(*DAY_KEY, F.lit(True).alias("stored"))
        .distinct()
    )
    total_count, updated_count = (
        latest_df.join(stored_keys, DAY_KEY, "left")
        .agg(F.count("*"), F.count("stored"))
        .collect()[0]
    )
    edits.upsert(raw_table, latest_df, DAY_KEY)
    report = MergeReport(updated_count, total_count - updated_count)
    log.info("Raw prices: %s", report)
    return report


def apply_incremental_revisions(
    warehouse: Warehouse, revisions: DataFrame
) -> DataFrame:
    """Apply ``revisions`` to the processed table incrementally and return the changed rows.

    Only day partitions with a changed row are rewritten. The result matches a full recompute.
    """
    processed_table = warehouse.daily_prices
    changeset = materialize(
        prices.build_revision_changeset(processed_table.read(), revisions)
    )
    upserts = changeset.where(F.col("change_type") != "delete").drop("change_type")
    new_rows = upserts.withColumn("price_date", to_iso_date("day_timestamp"))
    edits.rewrite_affected_partitions(
        processed_table,
        changeset,
        lambda stored_df: stored_df.join(changeset, DAY_KEY, "left_anti").unionByName(
            new_rows
        ),
    )
    return changeset


def rebuild_price_versions(
    warehouse: Warehouse, revisions: DataFrame, raw_df: DataFrame | None = None
) -> int:
    """Rebuild ``price_versions`` from the revisions and ``raw_df``, which defaults to the warehouse's raw table."""
    raw_df = warehouse.raw_prices.read() if raw_df is None else raw_df
    return warehouse.price_versions.replace_all(
        prices.version_history(raw_df, revisions)
    )
