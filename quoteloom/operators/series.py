"""Recursive calculations over daily series that cannot be expressed as window functions.

Spark collects each symbol's series into one row, whose size is bounded by the number of calendar days. Each
task then iterates over time once per batch, vectorized across symbols, instead of once per symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SYMBOLS_PER_BATCH = 512


def aggregate_series(df: DataFrame, value_col: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per symbol with date-ordered arrays of epoch ``days`` and ``values``, plus ``extra_aggs``."""
    point = F.struct(
        F.unix_date("utc_day").alias("day"), F.col(value_col).alias("value")
    )
    aggregated = df.groupBy("company").agg(
        F.sort_array(F.collect_list(point)).alias("points"), *extra_aggs
    )
    return aggregated.withColumns(
        {"days": F.col("points.day"), "values": F.col("points.value")}
    ).drop("points")


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``_SYMBOLS_PER_BATCH`` rows to limit matrix size."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SYMBOLS_PER_BATCH):
            yield batch.slice(start, _SYMBOLS_PER_BATCH)


def map_batches(
    series: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each batch of aggregated series. It must return a dict of columns keyed by name."""
    return series.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in split_batches(batches)
        ),
        schema,
    )


def to_padded_matrix(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column per series, zero-padded at the end, and its validity mask."""
    lengths = list_array.value_lengths().to_numpy()
    mask = np.arange(lengths.max())[:, None] < lengths
    matrix = np.zeros(mask.shape)
    matrix.T[mask.T] = list_array.flatten().to_numpy()
    return matrix, mask


def to_calendar_matrix(
    series: pa.RecordBatch, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol-by-day matrix, with missing days filled with zeros, and its validity mask."""
    days = series["days"]
    symbol_idx = np.repeat(np.arange(series.num_rows), days.value_lengths().to_numpy())
    day_idx = np.searchsorted(calendar, days.flatten().to_numpy())
    matrix = np.zeros((series.num_rows, len(calendar)))
    mask = np.zeros((series.num_rows, len(calendar)), bool)
    matrix[symbol_idx, day_idx], mask[symbol_idx, day_idx] = (
        series["values"].flatten().to_numpy(),
        True,
    )
    return matrix, mask


def sum_over_symbols(
    series: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of ``shape`` that ``func`` returns for each batch, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, split_batches(batches)), np.zeros(shape))
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum.flat[nonzero_indices]}
        )

    sums = (
        series.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total
