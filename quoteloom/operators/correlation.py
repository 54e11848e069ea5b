"""Pairwise correlations between the daily returns of many symbols.

Each pair's Pearson correlation is computed over the days on which both symbols have a return. It requires at least
``MIN_RETURNS`` such days, and neither series may be constant over them.

The full set of pairs is never materialized as rows. Symbols are partitioned into blocks of bounded size, and each task
compares two blocks by matrix multiplication, one *tile* at a time, emitting only what the caller selects. Exact results
require comparing all block pairs; ``operators.likely_pairs`` is far cheaper but misses a small share of strong pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.functions.numbers import is_non_constant
from quoteloom.operators import series
from quoteloom.operators.prices import MIN_RETURNS
from quoteloom.runtime import BLOCK_RETURNS, TILE_SYMBOLS, materialize

# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5
_STRIP_ROWS = 128


def normalize_returns(returns: DataFrame) -> DataFrame:
    """Aggregate each symbol's returns into a zero-mean, unit-norm series, dropping constant or too-short series.

    ``deviation`` is the standard deviation before normalization.
    """
    aggregated = series.aggregate_series(
        returns,
        "day_return",
        F.avg("day_return").alias("mean"),
        F.stddev_pop("day_return").alias("deviation"),
        F.count("*").alias("returns"),
        (is_non_constant("day_return") & (F.count("*") >= MIN_RETURNS)).alias("usable"),
    )
    scaled = F.transform(
        "values",
        lambda value: (value - F.col("mean"))
        / (F.col("deviation") * F.sqrt("returns")),
    )
    return materialize(
        aggregated.where("usable").select(
            "company", "days", scaled.alias("values"), "deviation"
        )
    )


def collect_trading_days(series_df: DataFrame) -> np.ndarray:
    """Collect the sorted epoch days on which at least one symbol has a return."""
    days = (
        series_df.select(F.explode("days").alias("day"))
        .agg(F.collect_set("day"))
        .collect()[0][0]
    )
    return np.array(sorted(days), np.int32)


@dataclass(frozen=True)
class Tile:
    """Correlation matrix between the ``left`` and ``right`` series, both sorted by name; NaN where undefined.

    When the two sides are the same, each pair appears once, above the diagonal.
    """

    left: pa.RecordBatch
    right: pa.RecordBatch
    correlation: np.ndarray
    shared_days: np.ndarray

    def pairs(self, rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        """Return one row per selected cell, with the two company names in ascending order."""
        left = self.left["company"].take(rows)
        right = self.right["company"].take(columns)
        return pa.table(
            {
                "company_a": pc.min_element_wise(left, right),
                "company_b": pc.max_element_wise(left, right),
                "correlation": self.correlation[rows, columns],
                "shared_days": self.shared_days[rows, columns].astype(np.int64),
            }
        )


def _stable_correlation(
    x: np.ndarray, y: np.ndarray, shared_mask: np.ndarray
) -> np.ndarray:
    """Correlate ``x`` with each row of ``y``, centring on shared days before squaring for numerical stability."""

    def demean(values: np.ndarray) -> np.ndarray:
        values = np.broadcast_to(values, shared_mask.shape)
        shifted = values - values.max(
            axis=1, where=shared_mask, initial=-np.inf, keepdims=True
        )
        return (
            shifted - shifted.mean(axis=1, where=shared_mask, keepdims=True)
        ) * shared_mask

    x, y = demean(x), demean(y)
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _compute_tile(left: pa.RecordBatch, right: pa.RecordBatch) -> Tile:
    """Compute a correlation tile one strip of rows at a time to limit the memory used by intermediate sums."""
    calendar = np.union1d(
        *(pc.unique(side["days"].flatten()).to_numpy() for side in (left, right))
    )
    (left_values, left_mask), (y, has_y) = series.to_calendar_matrix(
        left, calendar
    ), series.to_calendar_matrix(right, calendar)
    indicator_y = has_y.astype(float)
    y_squared = y * y
    tile = Tile(
        left,
        right,
        np.empty((len(left), len(right))),
        np.empty((len(left), len(right)), np.int32),
    )
    for start in range(0, len(left), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        x = left_values[strip]
        has_x = left_mask[strip]
        indicator_x = left_mask[strip].astype(float)
        n_shared = indicator_x @ indicator_y.T
        sum_x = x @ indicator_y.T
        sum_sq_x = (x * x) @ indicator_y.T
        sum_y = indicator_x @ y.T
        sum_sq_y = indicator_x @ y_squared.T
        is_eligible = (
            np.triu(n_shared >= MIN_RETURNS, start + 1)
            if left is right
            else n_shared >= MIN_RETURNS
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            sq_dev_x, sq_dev_y = (
                sum_sq_x - sum_x**2 / n_shared,
                sum_sq_y - sum_y**2 / n_shared,
            )
            correlation = (x @ y.T - sum_x * sum_y / n_shared) / np.sqrt(
                sq_dev_x * sq_dev_y
            )
            is_unstable = is_eligible & (
                (sq_dev_x <= _CANCELLATION_TOLERANCE * sum_sq_x)
                | (sq_dev_y <= _CANCELLATION_TOLERANCE * sum_sq_y)
            )
            for row in np.flatnonzero(is_unstable.any(axis=1)):
                col_mask = is_unstable[row]
                correlation[row, col_mask] = _stable_correlation(
                    x[row], y[col_mask], has_x[row] & has_y[col_mask]
                )
        tile.correlation[strip], tile.shared_days[strip] = (
            np.where(is_eligible, correlation.clip(-1, 1), np.nan),
            n_shared,
        )
    return tile


def _take_sorted_rows(
    batches: list[pa.RecordBatch], rows: np.ndarray
) -> pa.RecordBatch:
    """Take rows by global index across ``batches``, sorted by name. Taking from a table would copy all of it."""
    spans = pairwise(np.cumsum([0, *map(len, batches)]))
    parts = [
        batch.take(rows[(rows >= start) & (rows < end)] - start)
        for batch, (start, end) in zip(batches, spans)
    ]
    return (
        pa.Table.from_batches(parts).sort_by("company").combine_chunks().to_batches()[0]
    )


def _iter_tile_sides(
    batches: list[pa.RecordBatch], low: int, high: int, tile_size: int
) -> Iterator[tuple[pa.RecordBatch, ...]]:
    """Yield the left and right sides of each tile in a block pair, copying only the current sides from ``batches``."""
    assignments = pa.Table.from_batches(batches).select(["company", "block"])
    sorted_idx = pc.sort_indices(assignments["company"]).to_numpy().astype(np.int64)
    left_idx, right_idx = (
        sorted_idx[assignments["block"].to_numpy()[sorted_idx] == block]
        for block in (low, high)
    )
    for left_start in range(0, len(left_idx), tile_size):
        left = _take_sorted_rows(batches, left_idx[left_start : left_start + tile_size])
        if low == high:
            yield left, left
        for right_start in range(
            left_start + tile_size if low == high else 0, len(right_idx), tile_size
        ):
            yield left, _take_sorted_rows(
                batches, right_idx[right_start : right_start + tile_size]
            )


def group_block_pairs(blocked_df: DataFrame) -> GroupedData:
    """Replicate each row once per partner block and group by block pair (``bucket``, ``low``, ``high``).

    Within a ``bucket``, a row's ``block`` is paired with its ``partners``: an array of block ids, or an integer ``n``
    meaning blocks 0 to ``n - 1``.
    """
    partners = F.col("partners")
    if not isinstance(blocked_df.schema["partners"].dataType, ArrayType):
        partners = F.sequence(F.lit(0), partners - 1)
    replicated = blocked_df.withColumn("partner", F.explode(partners))
    pair_key = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        replicated.withColumns(pair_key)
        .drop("partner", "partners")
        .groupBy("bucket", "low", "high")
    )


def map_tiles(
    blocked_df: DataFrame, tile_fn: Callable[[Tile], pa.Table], schema: str
) -> DataFrame:
    """Apply ``tile_fn`` to every tile of the block pairs from :func:`group_block_pairs` and combine the results."""
    tile_size = TILE_SYMBOLS.of(blocked_df.sparkSession)

    def compare_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, low, high = (part.as_py() for part in key)
        for left, right in _iter_tile_sides(list(batches), low, high, tile_size):
            yield from tile_fn(_compute_tile(left, right)).combine_chunks().to_batches()

    return group_block_pairs(blocked_df).applyInArrow(compare_blocks, schema)


def get_series_count_and_block_size(series_df: DataFrame) -> tuple[int, int]:
    """Return the total number of series and the number of series per block."""
    n_series, max_length = series_df.agg(F.count("*"), F.max(F.size("days"))).first()
    return n_series, max(
        1, BLOCK_RETURNS.of(series_df.sparkSession) // (max_length or 1)
    )


def assign_all_pair_blocks(series_df: DataFrame) -> DataFrame:
    """Hash-partition the series into blocks so that every pair is compared in exactly one tile.

    Each series is shuffled once per block, so this uses the fewest blocks that fit in memory and keep all cores busy.
    """
    spark, (n_series, block_size) = (
        series_df.sparkSession,
        get_series_count_and_block_size(series_df),
    )
    blocks_for_parallelism = min(
        n_series / TILE_SYMBOLS.of(spark),
        2 * math.sqrt(spark.sparkContext.defaultParallelism),
    )
    n_blocks = F.lit(
        math.ceil(max(1, n_series / block_size, blocks_for_parallelism))
    ).cast("long")
    return series_df.withColumns(
        {
            "bucket": F.lit(0),
            "block": F.pmod(F.xxhash64("company"), n_blocks),
            "partners": n_blocks,
        }
    )
