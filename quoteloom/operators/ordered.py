"""Skew-tolerant window functions for groups that may be too large for one task.

A window partitioned by symbol sends all rows of a hot symbol to one task. Here, large groups are
range-partitioned into blocks, the window runs per block, and state is carried across blocks using one summary
row per block. Boundaries come from a sample, which only affects load balancing: every row is processed and the
results match those of a plain window. If there are no large groups, a plain window is used.

Key and order columns must not be null, and the ordering must be unique within each group. The input is read
more than once, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.numbers import as_column, zero_if_null
from quoteloom.runtime import BLOCK_ROWS, evaluate_once

BLOCK = "_block"
UNCUT = -1

# Block size grows until there are at most this many boundaries, which limits the data collected and broadcast.
MAX_CUTS = 20_000
_SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class BlockBoundaries:
    """Range boundaries that split large groups into blocks.

    ``is_cut`` indicates whether a row's group is split. ``levels`` stores the boundaries as a binary search tree,
    one array per level starting at the root, to be compared with a row's ``position``.
    """

    is_cut: Column
    position: Column
    levels: list[Column]

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK``: the number of boundaries before the row, or ``UNCUT`` if its group is not split.

        One projection per level keeps the search eligible for codegen, unlike a loop over an array.
        """
        df = rows.withColumn(BLOCK, F.when(self.is_cut, 0))
        for level in self.levels:
            is_after_boundary = F.get(level, BLOCK) < self.position
            df = df.withColumn(
                BLOCK, 2 * F.col(BLOCK) + F.when(is_after_boundary, 1).otherwise(0)
            )
        return evaluate_once(
            df, rows.columns, **{BLOCK: F.coalesce(BLOCK, F.lit(UNCUT))}
        )


def find_block_boundaries(
    rows: DataFrame, key_cols: list[str], order_cols: list[str]
) -> BlockBoundaries | None:
    """Sample block boundaries for the large groups in ``rows``. Return ``None`` if every group fits in one block."""
    positions = rows.select(*key_cols, *order_cols)
    position = F.struct(*positions.columns)
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    as_json = F.transform(
        F.sort_array(F.collect_list(position)), lambda boundary: F.to_json(boundary)
    )
    block_rows = BLOCK_ROWS.of(rows.sparkSession)
    while True:
        step = min(block_rows, _SAMPLES_PER_BLOCK)
        sample = positions.sample(step / block_rows, seed=0).withColumn(
            "_place", row_number
        )
        candidates = sample.where(F.col("_place") % step == 0)
        boundaries, key_hashes = (
            candidates.limit(MAX_CUTS + 1)
            .agg(as_json, F.collect_set(F.xxhash64(*key_cols)))
            .collect()[0]
        )
        if len(boundaries) <= MAX_CUTS:
            break
        block_rows *= max(2, math.ceil(candidates.count() / MAX_CUTS))
    if not boundaries:
        return None

    def build_level(stride: int) -> Column:
        literal = f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"
        return F.from_json(F.lit(literal), f"array<{positions.schema.simpleString()}>")

    levels = [
        build_level(1 << power)
        for power in reversed(range(len(boundaries).bit_length()))
    ]
    return BlockBoundaries(F.xxhash64(*key_cols).isin(key_hashes), position, levels)


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over all preceding rows in a group, whose partial results can be merged across blocks."""

    value: Column
    running: Callable[[Column], Column]
    of_block: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]


def preceding_sum(value: Column | str) -> PrecedingAggregate:
    return PrecedingAggregate(
        as_column(value),
        running=F.sum,
        of_block=lambda values, _: F.sum(values),
        join=lambda prefix, local: F.coalesce(prefix + local, prefix, local),
    )


def preceding_max(value: Column | str) -> PrecedingAggregate:
    return PrecedingAggregate(
        as_column(value),
        running=F.max,
        of_block=lambda values, _: F.max(values),
        join=F.greatest,
    )


def preceding_value(value: Column | str) -> PrecedingAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return PrecedingAggregate(
        as_column(value),
        running=lambda values: F.last(values, ignorenulls=True),
        of_block=lambda values, position: F.max_by(
            values, F.when(values.isNotNull(), position)
        ),
        join=lambda prefix, local: F.coalesce(local, prefix),
    )


def preceding_window(key_cols: list[str], order_cols: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding(
    rows: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    **aggs: PrecedingAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. They are null on the group's first row."""
    boundaries = find_block_boundaries(rows, key_cols, order_cols)
    if boundaries is None:
        group_window = preceding_window(key_cols, order_cols)
        return rows.withColumns(
            {
                name: agg.running(agg.value).over(group_window)
                for name, agg in aggs.items()
            }
        )

    block_keys = [*key_cols, BLOCK]
    summaries = (
        boundaries.with_block(rows.where(boundaries.is_cut))
        .groupBy(*block_keys)
        .agg(
            *[
                agg.of_block(agg.value, F.struct(*order_cols)).alias(name)
                for name, agg in aggs.items()
            ]
        )
    )
    prefix_window = preceding_window(key_cols, [BLOCK])
    block_window = preceding_window(block_keys, order_cols)
    prefix_aggs = summaries.select(
        *block_keys,
        *[
            agg.running(F.col(name)).over(prefix_window).alias(f"_{name}")
            for name, agg in aggs.items()
        ],
    )
    return (
        boundaries.with_block(rows)
        .withColumns(
            {
                name: agg.running(agg.value).over(block_window)
                for name, agg in aggs.items()
            }
        )
        .join(F.broadcast(prefix_aggs), block_keys, "left")
        .select(
            *rows.columns,
            *[
                agg.join(F.col(f"_{name}"), F.col(name)).alias(name)
                for name, agg in aggs.items()
            ],
        )
    )


def with_row_index(
    rows: DataFrame, key_cols: list[str], order_cols: list[str], name: str = "place"
) -> DataFrame:
    """Add a zero-based row index within each group."""
    return with_preceding(
        rows, key_cols, order_cols, **{name: preceding_sum(F.lit(1))}
    ).withColumn(name, zero_if_null(name))


def with_neighbours(
    rows: DataFrame, key_cols: list[str], order_cols: list[str], value: str, reach: int
) -> DataFrame:
    """Add ``neighbours``: an array of ``value`` from the ``reach`` rows before and after, null beyond the group."""

    def collect_neighbours(window: WindowSpec) -> Column:
        return F.array(
            *[
                F.lead(value, offset).over(window)
                for offset in range(-reach, reach + 1)
                if offset
            ]
        )

    group_window = Window.partitionBy(*key_cols).orderBy(*order_cols)
    boundaries = find_block_boundaries(rows, key_cols, order_cols)
    if boundaries is None:
        return rows.withColumn("neighbours", collect_neighbours(group_window))

    block_window = Window.partitionBy(*key_cols, BLOCK).orderBy(*order_cols)

    def is_near_boundary(offset: int) -> Column:
        out_of_bounds = (
            F.lag(BLOCK, offset).over(block_window).isNull()
            | F.lead(BLOCK, offset).over(block_window).isNull()
        )
        return (F.col(BLOCK) != UNCUT) & out_of_bounds

    # Recompute rows near a block boundary. The rows within 2 * reach of a boundary include all their neighbours.
    per_block = boundaries.with_block(rows).withColumns(
        {
            "neighbours": collect_neighbours(block_window),
            "_short": is_near_boundary(reach),
        }
    )
    recomputed = (
        boundaries.with_block(rows.where(boundaries.is_cut))
        .withColumns(
            {"_short": is_near_boundary(reach), "_edge": is_near_boundary(2 * reach)}
        )
        .where("_edge")
        .withColumn("neighbours", collect_neighbours(group_window))
    )
    return (
        per_block.where("NOT _short")
        .unionByName(recomputed.where("_short").drop("_edge"))
        .drop(BLOCK, "_short")
    )
