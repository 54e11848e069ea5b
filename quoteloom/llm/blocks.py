"""Vectorized array helpers that let tasks process texts in blocks rather than one text or word at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 256 * 1024

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes in ``column``. Oversized values are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows with a binary ``text``. ``func`` must return the columns of ``schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(block)) for block in iter_blocks(batches, size=size)
        )

    return df.mapInArrow(map_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return :func:`segment_ids` for the given positions only."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into one concatenated array of their positions."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of length ``width`` fits within one segment."""
    return coverage_mask(
        offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1]), offsets[-1]
    )


def find_true_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split before each position in ``split_points``."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_edge = before != after
    is_edge[split_points] = True
    return np.flatnonzero(is_edge & after), np.flatnonzero(is_edge & before)


def find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` that occur in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def build_span_lists(
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Group sorted ranges into one list per segment, with ``start`` and ``end`` relative to the segment start."""
    segment_starts = offsets[segment_ids_at(offsets, starts)]
    spans = pa.record_batch(
        {"start": starts - segment_starts, "end": ends - segment_starts, **extra_fields}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


@dataclass(frozen=True)
class PackedStrings:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> PackedStrings:
        """Create a view of an Arrow column, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        _, offset_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def keep(self, mask: np.ndarray) -> PackedStrings:
        """Return the strings with only the bytes selected by ``mask``."""
        return PackedStrings(self.data[mask], lengths_to_offsets(mask)[self.bounds])


@dataclass(frozen=True)
class PackedWords(PackedStrings):
    """Packed words, each with one trailing space. Text ``t`` spans words ``first[t]`` to ``first[t + 1]``."""

    first: np.ndarray

    @classmethod
    def split(cls, texts: PackedStrings) -> PackedWords:
        """Split texts on ASCII whitespace."""
        is_non_whitespace = (texts.data != 32) & ((texts.data < 9) | (texts.data > 13))
        starts, ends = find_true_runs(is_non_whitespace, texts.bounds)
        offsets = lengths_to_offsets(ends - starts + 1)
        data = np.full(offsets[-1], 32, np.uint8)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data[is_word_byte] = texts.data[is_non_whitespace]
        return cls(data, offsets, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> np.ndarray:
        return RollingHash(self.data).of(self.bounds[:-1], self.bounds[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on all input bits."""
    values = values ^ (values >> 32)
    values *= 0xD6E8FEB86659FD93
    values ^= values >> 32
    return values


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Constant-time polynomial hashing of any range of a sequence. Hashes can collide, so a match is not conclusive."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            _powers(_HASH_BASE, len(symbols) + 1)[1:] * symbols, out=self._sums[1:]
        )
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(symbols) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` symbols."""
        return self.of(slice(None, -width), slice(width, None))
