"""Find strongly correlated pairs with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Two series can only be correlated over their overlapping days. Each series is therefore *indexed* (``is_host``) in one
window, its date range rounded to a fixed grid, and longer series *probe* that window using only their days within it.
In each window, series are hashed to their nearest random direction in several hash tables, and an indexed series is
compared with every series that shares one of its buckets. The bucket count scales with the number of indexed series,
so probing a window with few of them requires only one copy.

Buckets hold *sketches*: returns quantized to one byte per day of the window. The full series are hash-partitioned into
*groups*, and each is sent for exact comparison only to the groups in which its sketch matched a candidate.

The pairs found depend only on the data, not on how it is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators import series
from quoteloom.operators.correlation import (
    Tile,
    collect_trading_days,
    get_series_count_and_block_size,
    group_block_pairs,
)
from quoteloom.operators.prices import MIN_RETURNS
from quoteloom.runtime import materialize

# Allowed false negative rate for pairs exactly at the threshold; the rate is lower for stronger pairs.
MISS_RATE = 0.01

# Hashing treats missing days as zeros, so it is sized to allow for a 10% loss of similarity.
_WEAKENING = 0.9
_MAX_BUCKET_SYMBOLS = 2048
_MAX_DIRECTIONS = 256
# A return beyond this multiple of the series' median absolute return is an outlier.
_JUMP = 6
# The bucket collision probability has no closed form, so it is estimated from this many random pairs.
_TRIALS = 10_000
_SEED = 7

# Quantization levels for sketch bytes, in units of the series' typical deviation. Step size grows with magnitude so
# that outliers do not reduce the resolution of ordinary returns. The highest byte value marks a missing day.
_STEPS_PER_MOVE = 12
_LARGEST_STEP = 127
_MISSING = 255
_LEVELS = np.append(
    np.sinh(np.arange(-_LARGEST_STEP, _LARGEST_STEP + 1) / _STEPS_PER_MOVE), 0
).astype(np.float32)
# Sketch correlations may fall this far below the threshold. The actual quantization error is much smaller.
_SKETCH_MARGIN = 0.05
_SKETCHES_PER_STEP = 512
# More groups mean fewer unnecessary exact comparisons, but more replication of series with many candidates.
_SYMBOLS_PER_GROUP_PAIR = 256


def _masked_median(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each row's median where ``mask`` is true, as a column vector; infinity if no values are selected."""
    ordered = np.sort(np.where(mask, values, np.inf), axis=1)
    counts = mask.sum(axis=1, keepdims=True)
    return np.take_along_axis(
        ordered, np.hstack([(counts - 1) // 2, counts // 2]), axis=1
    ).mean(axis=1, keepdims=True)


@dataclass(frozen=True)
class DirectionHash:
    """Random projection LSH with ``tables`` hash tables.

    Each bucket ID concatenates ``digits`` hashes, each the index of the nearest of ``directions`` random vectors.
    """

    directions: int
    digits: int
    tables: int

    @classmethod
    def sized(cls, symbols: int, cosine: float) -> DirectionHash:
        """Choose the fewest buckets that fit ``symbols`` and enough tables to meet ``MISS_RATE`` at ``cosine``.

        Smaller buckets would need more tables, and every table adds a copy of each sketch.
        """
        num_buckets = symbols / _MAX_BUCKET_SYMBOLS
        if num_buckets <= 1:
            return cls(directions=1, digits=0, tables=1)
        digits = math.ceil(math.log(num_buckets, _MAX_DIRECTIONS))
        directions = math.ceil(num_buckets ** (1 / digits))
        base, noise = np.random.default_rng(_SEED).standard_normal(
            (2, _TRIALS, directions)
        )
        correlated = cosine * base + math.sqrt(1 - cosine**2) * noise
        collisions = max(1, np.sum(base.argmax(axis=1) == correlated.argmax(axis=1)))
        return cls(
            directions,
            digits,
            math.ceil(
                math.log(MISS_RATE)
                / math.log1p(-((collisions / (_TRIALS + 1)) ** digits))
            ),
        )

    def buckets(self, values: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Return each row's bucket ID in every hash table.

        An outlier dominates a correlation if both series include its day, but must not mask the correlation if
        only one does. Tables therefore alternate between raw and clipped returns.
        """
        bucket_ids = np.zeros((len(values), self.tables), np.int64)
        rng = np.random.default_rng(_SEED)
        if not self.digits:
            return bucket_ids
        clip_limit = _JUMP * _masked_median(np.abs(values), filled)
        variants = values, np.where(
            clip_limit > 0, values.clip(-clip_limit, clip_limit), values
        )
        variants = [
            (variant - variant.mean(axis=1, where=filled, keepdims=True)) * filled
            for variant in variants
        ]
        for table, _ in np.ndindex(self.tables, self.digits):
            projection = rng.standard_normal((values.shape[1], self.directions))
            nearest = (
                variants[table % 2] @ (projection / np.linalg.norm(projection, axis=0))
            ).argmax(axis=1)
            bucket_ids[:, table] = bucket_ids[:, table] * self.directions + nearest
        return bucket_ids


def _with_windows(series_df: DataFrame) -> DataFrame:
    """Add ``length`` and ``start``: each series' date range, widened to a grid of at most a quarter of its length."""
    first = F.array_min("days")
    end = F.array_max("days") + 1
    step = F.pow(2, F.floor(F.log2(end - first)) - 2).cast("int")
    start = first - F.pmod(first, step)
    return series_df.withColumns(
        {"length": end + F.pmod(-end, step) - start, "start": start}
    )


def _quantize_returns(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Quantize returns to one byte per day, discarding each row's centre and scale, which correlation ignores."""
    centred = values - _masked_median(values, filled)
    steps = np.rint(
        np.arcsinh(centred / _masked_median(np.abs(centred), filled & (centred != 0)))
        * _STEPS_PER_MOVE
    )
    return np.where(
        filled, steps.clip(-_LARGEST_STEP, _LARGEST_STEP) + _LARGEST_STEP, _MISSING
    ).astype(np.uint8)


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the sketch pairs whose correlation over overlapping days may reach ``threshold``."""
    (x, mask_x), (y, mask_y) = (
        (_LEVELS[codes], (codes != _MISSING).astype(np.float32))
        for codes in (left, right)
    )
    overlap = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_product = ((x * x) @ mask_y.T - sum_x**2 / overlap) * (
            mask_x @ (y * y).T - sum_y**2 / overlap
        )
        below_threshold = x @ y.T - sum_x * sum_y / overlap < (
            threshold - _SKETCH_MARGIN
        ) * np.sqrt(sum_sq_product)
    return (overlap >= MIN_RETURNS) & ~below_threshold


def _assign_buckets(series_df: DataFrame, threshold: float) -> DataFrame:
    """Compute each series' ``sketch`` and ``buckets`` for every ``window`` that it probes or is indexed in.

    The number of windows is bounded by the calendar.
    """
    series_df, calendar = _with_windows(
        series_df.select("company", "days", "values")
    ), collect_trading_days(series_df)
    counts = {
        (length, start): count
        for length, start, count in series_df.groupBy("length", "start")
        .count()
        .collect()
    }
    hashers = {
        window: DirectionHash.sized(counts[window], threshold * _WEAKENING)
        for window in sorted(counts)
    }

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_ids = {window: window_id for window_id, window in enumerate(hashers)}
        for batch in series.split_batches(batches):
            values, filled = series.to_calendar_matrix(batch, calendar)
            index_windows = np.array(
                [
                    window_ids[key]
                    for key in zip(
                        batch["length"].to_pylist(), batch["start"].to_pylist()
                    )
                ]
            )
            for window_id, ((length, start), hasher) in enumerate(hashers.items()):
                days = slice(*np.searchsorted(calendar, (start, start + length)))
                rows = np.flatnonzero(
                    (index_windows >= window_id)
                    & (filled[:, days].sum(axis=1) >= MIN_RETURNS)
                )
                if rows.size:
                    windowed = values[rows, days], filled[rows, days]
                    window_cols = {
                        "window": np.full(len(rows), window_id),
                        "is_host": index_windows[rows] == window_id,
                    }
                    hash_cols = {
                        "sketch": [
                            row.tobytes() for row in _quantize_returns(*windowed)
                        ],
                        "buckets": [*hasher.buckets(*windowed)],
                    }
                    yield pa.record_batch(
                        {
                            "company": batch["company"].take(rows),
                            **window_cols,
                            **hash_cols,
                        }
                    )

    schema = "company string, window long, is_host boolean, sketch binary, buckets array<long>"
    return materialize(series_df.mapInArrow(hash_batches, schema))


def _split_buckets_into_blocks(sketches: DataFrame, block_size: int) -> DataFrame:
    """Split buckets of any size into blocks, indexed series first. Probe blocks pair only with indexed blocks."""
    sketches = sketches.select("*", F.posexplode("buckets").alias("table", "name"))
    sketches = sketches.withColumn(
        "bucket", F.concat_ws(":", "window", "table", "name")
    )
    is_indexed = F.col("is_host")
    symbol_hash = F.xxhash64("company")
    block_counts = sketches.groupBy("bucket").agg(
        F.ceil(F.count_if(is_indexed) / block_size).alias("host_blocks"),
        F.ceil(F.count_if(~is_indexed) / block_size).alias("visitor_blocks"),
    )
    index_blocks = F.col("host_blocks")
    probe_blocks = F.col("visitor_blocks")
    return sketches.join(
        F.broadcast(block_counts.where(index_blocks > 0)), "bucket"
    ).select(
        "company",
        "group",
        "sketch",
        "bucket",
        F.when(is_indexed, F.pmod(symbol_hash, index_blocks))
        .otherwise(index_blocks + F.pmod(symbol_hash, probe_blocks))
        .alias("block"),
        F.when(is_indexed, index_blocks + probe_blocks)
        .otherwise(index_blocks)
        .alias("partners"),
    )


def _find_candidate_groups(
    sketches: DataFrame, num_groups: int, threshold: float
) -> DataFrame:
    """Return each company that has candidate matches, with the ``partner_groups`` that contain them."""

    def compare_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, left_block, right_block = (part.as_py() for part in key)
        codes = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(
            len(table), -1
        )
        block_ids = table["block"].to_numpy()
        group_ids = table["group"].to_numpy()
        left, right = (
            np.split(rows, range(_SKETCHES_PER_STEP, len(rows), _SKETCHES_PER_STEP))
            for rows in (
                np.flatnonzero(block_ids == left_block),
                np.flatnonzero(block_ids == right_block),
            )
        )
        has_candidate = np.zeros((len(table), num_groups), bool)
        for a, b in (
            combinations_with_replacement(left, 2)
            if left_block == right_block
            else product(left, right)
        ):
            pair_mask = _candidate_pair_mask(codes[a], codes[b], threshold)
            rows, columns = np.nonzero(np.triu(pair_mask, 1) if a is b else pair_mask)
            has_candidate[a[rows], group_ids[b[columns]]] = has_candidate[
                b[columns], group_ids[a[rows]]
            ] = True
        rows, partner_groups = np.nonzero(has_candidate)
        return pa.table(
            {"company": table["company"].take(rows), "group": partner_groups}
        )

    candidates = group_block_pairs(sketches).applyInArrow(
        lambda key, table: compare_blocks(key, table), "company string, group long"
    )
    return candidates.groupBy("company").agg(
        F.collect_set("group").alias("partner_groups")
    )


def assign_candidate_blocks(series_df: DataFrame, threshold: float) -> DataFrame:
    """Assign blocks for ``map_tiles`` so that nearly every pair with correlation >= ``threshold`` is compared once.

    A series is shuffled once per block of each group containing a candidate, however many buckets the pair shares.
    """
    num_symbols, block_size = get_series_count_and_block_size(series_df)
    num_groups = max(1, math.ceil(math.sqrt(num_symbols / _SYMBOLS_PER_GROUP_PAIR)))
    num_blocks = num_groups * max(1, math.ceil(num_symbols / num_groups / block_size))
    symbol_hash = F.xxhash64("company")
    sketches = _assign_buckets(series_df, threshold).withColumn(
        "group", F.pmod(symbol_hash, F.lit(num_groups))
    )
    candidate_groups = _find_candidate_groups(
        _split_buckets_into_blocks(sketches, block_size), num_groups, threshold
    )
    partner_blocks = F.transform(
        "partner_groups",
        lambda group: F.sequence(group, F.lit(num_blocks - 1), F.lit(num_groups)),
    )
    block_cols = {
        "bucket": F.lit(0),
        "block": F.pmod(symbol_hash, F.lit(num_blocks)),
        "partners": F.flatten(partner_blocks),
    }
    return (
        series_df.join(candidate_groups.hint("merge"), "company")
        .withColumns(block_cols)
        .drop("partner_groups")
    )


def find_strong_pair_indices(
    tile: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the tile's pairs with a correlation of at least ``threshold``."""
    return np.nonzero(tile.correlation >= threshold)
