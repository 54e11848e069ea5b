"""Byte-level exact substring deduplication using suffix arrays.

A window's anchor is its minimizer, the smallest hash among its quarter-length substrings, so equal windows are routed
to the same shard. A suffix array is built for each shard by induced sorting. A window is repeated if and only if its
suffix has a longest common prefix (LCP) of at least the window width with an adjacent suffix in that array. See
``repeats`` for how the shards are built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.anchor_index import HitPredicate
from quoteloom.llm.blocks import (
    RollingHash,
    PackedStrings,
    map_blocks,
    mix64,
    expand_ranges,
    find_true_runs,
    build_span_lists,
)
from quoteloom.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from quoteloom.llm.repeats import (
    Excerpts,
    Symbols,
    excerpts_by_minimizer,
    repeated_symbol_mask,
    with_repeat_flags,
)

WINDOW_BYTES = 200
_SEPARATOR = 256


class SuffixArrayFinder:
    """Finds repeated windows of bytes; see ``repeats.RepeatFinder``."""

    def __init__(self, window: int):
        self.window = window
        self.anchor_width = -(-window // 4)
        self.bytes_per_anchor = (window - self.anchor_width) // 2 + 1

    def symbols(self, texts: PackedStrings) -> Symbols:
        return Symbols(
            texts.data, texts.bounds, texts.data, np.arange(len(texts.data) + 1)
        )

    def _minimisers(self, data: np.ndarray, bounds: np.ndarray) -> Excerpts:
        return excerpts_by_minimizer(
            RollingHash(data).windows(self.anchor_width),
            bounds,
            self.window,
            self.anchor_width,
        )

    def anchors(self, texts: PackedStrings) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimizers, rehashed to fill the index evenly because they are biased toward small values."""
        minimizers = self._minimisers(texts.data, texts.bounds).anchor
        return mix64(minimizers), np.ones(len(minimizers), bool)

    def suspects(self, symbols: Symbols, is_hit: HitPredicate) -> Excerpts:
        excerpts = self._minimisers(symbols.data, symbols.bounds)
        return excerpts.where(is_hit(mix64(excerpts.anchor)))

    def repeated(self, shard: pa.Table) -> np.ndarray:
        excerpts = PackedStrings.of(shard["content"])
        text = np.insert(
            excerpts.data.astype(np.int16), excerpts.bounds[1:], _SEPARATOR
        )
        predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
        is_repeated = lcp >= self.window
        is_repeated[predecessors[is_repeated]] = True
        return is_repeated[
            expand_ranges(
                excerpts.bounds[:-1] + np.arange(len(shard)),
                shard["windows"].to_numpy(),
            )
        ]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. A duplicate row therefore loses all its text, but texts shorter than a window are unchanged.

    Returns, for each row, ``doc_id``, ``n_bytes``, the removed ``spans`` as end-exclusive byte offsets, the remaining
    bytes as ``kept``, and those bytes decoded as ``text``, with partially removed characters replaced by U+FFFD.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte.")

    def remove_repeats(block: pa.RecordBatch) -> dict:
        texts = PackedStrings.of(block["text"])
        is_repeated = repeated_symbol_mask(block["verdicts"], texts.bounds, window)
        return {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": build_span_lists(
                *find_true_runs(is_repeated, texts.bounds), texts.bounds
            ),
            "kept": texts.keep(~is_repeated).to_arrow(),
        }

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    cleaned = map_blocks(
        with_repeat_flags(docs, SuffixArrayFinder(window)), remove_repeats, schema
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
