"""Word-level exact substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half the window width, so every window contains a complete block. The
blocks are indexed, and every sliding n-gram of the same length is looked up in the index. All occurrences of a hit are
then extended left and right one word at a time, together rather than pairwise. Windows on which at least two
occurrences still match are repeats, and adjacent ones are merged into maximal repeats. See ``repeats`` for how the
occurrences of a hit are shuffled to the same shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.anchor_index import HitPredicate
from quoteloom.llm.blocks import (
    RollingHash,
    PackedStrings,
    PackedWords,
    lengths_to_offsets,
    map_blocks,
    segment_ids,
    find_true_runs,
    build_span_lists,
    window_start_mask,
)
from quoteloom.llm.repeats import (
    Excerpts,
    Symbols,
    excerpts_by_minimizer,
    repeated_symbol_mask,
    with_repeat_flags,
)

WINDOW_WORDS = 35

# Sentinel for index misses. It sorts after every hit because hits have their lowest bit cleared.
_MISS = np.uint64(2**64 - 1)


def _refine_classes(classes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Refine equivalence classes so that two rows share a class only if they did before and have equal ``keys``."""
    return np.unique(classes << 32 | keys, return_inverse=True)[1]


class BlockAnchorFinder:
    """Finds repeated windows of words; see ``repeats.RepeatFinder``."""

    bytes_per_anchor = 6

    def __init__(self, window: int):
        self.window = window
        self.anchor_width = (window + 1) // 2

    def symbols(self, texts: PackedStrings) -> Symbols:
        words = PackedWords.split(texts)
        return Symbols(words.hashes(), words.first, words.data, words.bounds)

    def anchors(self, texts: PackedStrings) -> tuple[np.ndarray, np.ndarray]:
        words = self.symbols(texts)
        starts = np.flatnonzero(window_start_mask(words.bounds, self.anchor_width))
        is_block_start = (
            starts - words.bounds[segment_ids(words.bounds)[starts]]
        ) % self.anchor_width == 0
        return (
            RollingHash(words.values).windows(self.anchor_width)[starts],
            is_block_start,
        )

    def suspects(self, symbols: Symbols, is_hit: HitPredicate) -> Excerpts:
        """Return candidate excerpts, anchoring each window on its smallest hit.

        A window may contain many hits, but extending one is enough because identical windows select the same hit.
        """
        hashes = RollingHash(symbols.values).windows(self.anchor_width)
        hits = np.where(is_hit(hashes), hashes >> 1 << 1, _MISS)
        excerpts = excerpts_by_minimizer(
            hits, symbols.bounds, self.window, self.anchor_width
        )
        return excerpts.where(excerpts.anchor != _MISS)

    def repeated(self, shard: pa.Table) -> np.ndarray:
        words = PackedWords.split(PackedStrings.of(shard["content"]))
        encoded_words = words.to_arrow().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        anchor_offsets = shard["lead"].to_numpy()
        window_counts = shard["windows"].to_numpy()
        anchor_positions = words.first[:-1] + anchor_offsets
        unique_sentinels = len(encoded_words.dictionary) + np.arange(len(shard))

        def extend_matches(classes: np.ndarray, offsets: range) -> list[np.ndarray]:
            """Return the equivalence classes of the occurrences after extending by 0, 1, 2, ... words."""
            classes_by_step = [classes]
            for positions in (anchor_positions + offset for offset in offsets):
                in_bounds = (positions >= words.first[:-1]) & (
                    positions < words.first[1:]
                )
                classes_by_step.append(
                    _refine_classes(
                        classes_by_step[-1],
                        np.where(
                            in_bounds,
                            word_ids.take(positions, mode="clip"),
                            unique_sentinels,
                        ),
                    )
                )
            return classes_by_step

        max_extension = self.window - self.anchor_width
        anchor_classes = extend_matches(
            np.zeros(len(shard), np.int64), range(self.anchor_width)
        )[-1]
        left_classes = extend_matches(anchor_classes, range(-1, -max_extension - 1, -1))
        right_classes = extend_matches(
            anchor_classes, range(self.anchor_width, self.window)
        )
        window_offsets = lengths_to_offsets(window_counts)
        is_repeated = np.zeros(window_offsets[-1], bool)
        for left_extension in range(max_extension + 1):
            window_classes = _refine_classes(
                left_classes[left_extension],
                right_classes[max_extension - left_extension],
            )
            is_repeated[
                (window_offsets[:-1] + anchor_offsets - left_extension)[
                    np.bincount(window_classes)[window_classes] > 1
                ]
            ] = True
        return is_repeated


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including overlapping ones
    and those within a single document. A duplicate row therefore loses all its text, unless it is shorter than a window.

    Returns, for each row, ``doc_id``, ``n_words``, the removed ``spans`` as end-exclusive word offsets, and ``text``
    containing the remaining words joined by single spaces.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def remove_repeats(block: pa.RecordBatch) -> dict:
        words = PackedWords.split(PackedStrings.of(block["text"]))
        is_repeated = repeated_symbol_mask(block["verdicts"], words.first, window)
        remaining_texts = PackedStrings(words.data, words.bounds[words.first]).keep(
            np.repeat(~is_repeated, np.diff(words.bounds))
        )
        return {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.first),
            "spans": build_span_lists(
                *find_true_runs(is_repeated, words.first), words.first
            ),
            "text": pc.binary_slice(remaining_texts.to_arrow(), 0, -1),
        }

    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, text binary"
    cleaned = map_blocks(
        with_repeat_flags(docs, BlockAnchorFinder(window)), remove_repeats, schema
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))
