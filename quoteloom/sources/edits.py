"""Deletes, upserts and merges on a stored table. Each is atomic and rewrites only the affected table partitions
(slices). Inputs are evaluated more than once, so pass DataFrames that are materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import Table

_MAX_PARTITIONS = 1 << 20


@dataclass(frozen=True)
class ChangeCounts:
    """The number of rows deleted and inserted by a table operation."""

    deleted: int = 0
    inserted: int = 0


def with_row_ids(
    df: DataFrame, table: Table, order_cols: list[str], rising: bool = False
) -> DataFrame:
    """Assign unique row IDs greater than any in ``table``. With ``rising``, IDs increase in ``order_cols`` order.

    ``order_cols`` must uniquely identify each row, so that IDs are deterministic across task retries.
    """
    id_offset = F.monotonically_increasing_id()
    if rising:
        df = df.repartitionByRange(*order_cols)
    else:
        # Spark reserves 2**33 IDs per partition. Interleaving them makes a stream's ID space last decades, not months.
        id_offset = id_offset % (1 << 33) * _MAX_PARTITIONS + F.spark_partition_id()
    return df.sortWithinPartitions(*order_cols).withColumn(
        "row_id", id_offset + (table.last_id() or 0) + 1
    )


def replace_rows(
    table: Table,
    partitions: Iterable[int],
    retain_fn: Callable[[DataFrame], DataFrame],
    new_df: DataFrame,
) -> ChangeCounts:
    """Keep the rows of ``partitions`` that ``retain_fn`` returns and insert ``new_df``, counting during the write."""
    partitions = set(partitions).intersection(table.slices())
    new_df = new_df.select(*table.schema.names)
    if not partitions:
        return ChangeCounts(inserted=table.append(new_df))
    snapshot_df = table.read(partitions)
    read_obs = Observation()
    insert_obs = Observation()

    def apply_replacement(stored_df: DataFrame) -> DataFrame:
        retained_df = retain_fn(stored_df.observe(read_obs, F.count("*").alias("rows")))
        combined_df = retained_df.unionByName(
            new_df.withColumn("_added", F.lit(True)), allowMissingColumns=True
        )
        return combined_df.observe(insert_obs, F.count("_added").alias("rows"))

    num_written = table.rewrite(partitions, apply_replacement)
    if not num_written:
        # Spark optimizes away a plan that produces no rows, along with its observed metrics.
        return ChangeCounts(deleted=snapshot_df.count())
    return ChangeCounts(
        deleted=read_obs.get["rows"] + insert_obs.get["rows"] - num_written,
        inserted=insert_obs.get["rows"],
    )


def delete_days(
    table: Table, days: Iterable[int], symbols: Symbols | None = None
) -> ChangeCounts:
    """Delete ``days`` from a table partitioned by day, restricted to ``symbols`` if given."""
    retain_fn = (
        (lambda stored_df: stored_df.limit(0)) if symbols is None else symbols.drop
    )
    return replace_rows(table, days, retain_fn, table.read([]))


def replace_key_sets(table: Table, batch_df: DataFrame) -> ChangeCounts:
    """Delete every row whose company and day each appear in ``batch_df``, then insert the batch.

    Company and day are matched independently, so a recomputed history replaces everything it spans.
    """
    symbols = Symbols(batch_df)
    return replace_rows(
        table, table.slices_touched_by(batch_df), symbols.drop, batch_df
    )


def upsert(
    table: Table, df: DataFrame, key_cols: list[str], batch_id: int | None = None
) -> None:
    """Upsert ``df``, replacing stored rows that match on ``key_cols`` and inserting unmatched rows."""
    df = df.select(*table.schema.names)
    rewrite_affected_partitions(
        table,
        df,
        lambda stored_df: stored_df.join(df, key_cols, "left_anti").unionByName(df),
        batch_id,
    )


def merge(
    table: Table, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame], batch_id: int
) -> None:
    """Merge a micro-batch's partial aggregates with the stored ones by applying ``agg_fn`` to their union."""
    rewrite_affected_partitions(
        table,
        df,
        lambda stored_df: agg_fn(stored_df.unionByName(df, allowMissingColumns=True)),
        batch_id,
    )


def rewrite_affected_partitions(
    table: Table,
    df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
    slice_by: Column | None = None,
) -> None:
    """Apply ``transform_fn`` to the table partitions affected by ``df``. Skip the write if ``df`` is empty."""
    partitions = table.slices_touched_by(df, slice_by)
    if partitions or not df.isEmpty():
        table.rewrite(partitions, transform_fn, batch_id)
