"""Distributed detection of every fixed-width window that occurs at least twice in a corpus.

Each window is assigned one anchor inside it. The anchor depends only on the window's content, so equal windows have
the same anchor at the same offset. An excerpt is a run of consecutive windows that share an anchor.

1. Look up all anchors in a distributed index and extract only the excerpts whose anchor is a hit.
2. Deduplicate the excerpts and partition them by anchor into shards of bounded size. Excerpts with a skewed anchor
   are split again using longer anchors, up to the full window width.
3. Run the finder on each shard to identify the false positives: candidate windows that occur only once.
4. Subtract the unique windows (step 3) from the candidates (step 1) to get each document's repeated windows.

Reporting unique windows instead of repeated ones keeps frequent passages cheap: a unique window has one position, so
no list of occurrences is ever collected or joined back. Hashes only route text; matches are confirmed on content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.anchor_index import HitPredicate, apply_with_hits
from quoteloom.llm.blocks import (
    RollingHash,
    PackedStrings,
    iter_blocks,
    lengths_to_offsets,
    coverage_mask,
    segment_ids_at,
    find_true_runs,
    window_start_mask,
)
from quoteloom.llm.cluster import (
    SKEW_THRESHOLD_ROWS,
    GROUP_BYTES,
    hash_bucket,
    group_count,
    lookup_join,
    materialize_to_parquet,
)
from quoteloom.llm.corpus import KEY_COLUMNS, KEY_FIELDS, select_text_bytes

_RUN = [*KEY_COLUMNS, "first", "windows"]
_RUN_FIELDS = f"{KEY_FIELDS}, first long, windows long"
_EXCERPT_FIELDS = f"{_RUN_FIELDS}, anchor long, lead long, copies long, content binary"
_SHARDS_PER_GROUP = 4


@dataclass(frozen=True)
class Excerpts:
    """Runs of ``windows`` consecutive windows starting at ``first``, with the ``anchor`` at ``first + lead``."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray

    def where(self, mask: np.ndarray) -> Excerpts:
        return Excerpts(
            self.first[mask], self.windows[mask], self.anchor[mask], self.lead[mask]
        )


@dataclass(frozen=True)
class Symbols:
    """A batch of texts tokenized into bytes or words. Symbol ``i`` is ``values[i]`` and starts at ``data[offsets[i]]``."""

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class RepeatFinder(Protocol):
    """A strategy for finding repeats of ``window`` symbols using anchors of ``anchor_width`` symbols."""

    window: int
    anchor_width: int
    bytes_per_anchor: int

    def symbols(self, texts: PackedStrings) -> Symbols:
        """Tokenize the texts into the symbols that windows are measured in."""

    def anchors(self, texts: PackedStrings) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes to look up in the index and a mask of those to also insert into it."""

    def suspects(self, symbols: Symbols, is_hit: HitPredicate) -> Excerpts:
        """Return the excerpts of all candidate windows, i.e. those the index cannot rule out as repeats."""

    def repeated(self, shard: pa.Table) -> np.ndarray:
        """Return a mask, in excerpt order, of the windows that occur at least twice in the shard."""


def excerpts_by_minimizer(
    hashes: np.ndarray, bounds: np.ndarray, window: int, anchor_width: int
) -> Excerpts:
    """Group consecutive windows by minimizer: the smallest anchor hash in the window, leftmost on ties."""
    minimizers = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    anchors_per_window = window - anchor_width + 1
    covered = 1
    while step := min(covered, anchors_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts, ends = find_true_runs(
        window_start_mask(bounds, window),
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
    )
    anchor_positions = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    return Excerpts(
        starts, ends - starts, hashes[anchor_positions], anchor_positions - starts
    )


def _build_runs_table(
    rows: pa.RecordBatch | pa.Table,
    bounds: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.Table:
    """Build a table of runs with their row key and document offset, adding the row's own offset if it is an excerpt."""
    row_indices = segment_ids_at(bounds, starts)
    base_offsets = (
        rows["first"].to_numpy()[row_indices] if "first" in rows.column_names else 0
    )
    keys = {name: rows[name].take(row_indices) for name in KEY_COLUMNS}
    return pa.table(
        {
            **keys,
            "first": starts - bounds[row_indices] + base_offsets,
            "windows": window_counts,
        }
    )


def _build_excerpts_table(
    batch: pa.RecordBatch, symbols: Symbols, excerpts: Excerpts
) -> pa.Table:
    table = _build_runs_table(batch, symbols.bounds, excerpts.first, excerpts.windows)
    return table.append_column(
        "anchor", [excerpts.anchor.view(np.int64)]
    ).append_column("lead", [excerpts.lead])


def _iter_excerpt_contents(
    symbols: Symbols, excerpts: Excerpts, window: int
) -> Iterator[bytes]:
    data = symbols.data.tobytes()
    last_window_starts = excerpts.first + excerpts.windows - 1
    starts = symbols.offsets[excerpts.first].tolist()
    ends = symbols.offsets[last_window_starts + window].tolist()
    return (data[start:end] for start, end in zip(starts, ends))


def _find_candidate_excerpts(
    finder: RepeatFinder, texts: pa.Table, is_hit: HitPredicate
) -> pa.Table:
    """Return a group's distinct excerpts with occurrence counts, plus its candidate window runs with null content."""
    content_counts = Counter()
    distinct_excerpts = []
    candidate_runs = []
    for block in iter_blocks(texts.to_batches()):
        symbols = finder.symbols(PackedStrings.of(block["text"]))
        excerpts = finder.suspects(symbols, is_hit)
        is_new = np.zeros(len(excerpts.first), bool)
        for i, content in enumerate(
            _iter_excerpt_contents(symbols, excerpts, finder.window)
        ):
            is_new[i] = content not in content_counts
            content_counts[content] += 1
        distinct_excerpts.append(
            _build_excerpts_table(block, symbols, excerpts.where(is_new))
        )
        is_candidate = coverage_mask(
            excerpts.first, excerpts.first + excerpts.windows, symbols.bounds[-1]
        )
        starts, ends = find_true_runs(is_candidate, symbols.bounds)
        candidate_runs.append(
            _build_runs_table(block, symbols.bounds, starts, ends - starts)
        )
    table = pa.concat_tables(distinct_excerpts).append_column(
        "copies", pa.array(content_counts.values(), pa.int64())
    )
    table = table.append_column("content", pa.array(list(content_counts), pa.binary()))
    return pa.concat_tables(
        [table, *candidate_runs], promote_options="default"
    ).combine_chunks()


def _split_excerpts(
    finder: RepeatFinder, anchor_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split excerpts into shorter ones that cover the same windows with longer anchors."""
    for block in iter_blocks(batches, "content"):
        symbols = finder.symbols(PackedStrings.of(block["content"]))
        hashes = RollingHash(symbols.values).windows(anchor_width)
        excerpts = excerpts_by_minimizer(
            hashes, symbols.bounds, finder.window, anchor_width
        )
        table = _build_excerpts_table(block, symbols, excerpts)
        table = table.append_column(
            "copies",
            block["copies"].take(segment_ids_at(symbols.bounds, excerpts.first)),
        )
        contents = pa.array(
            _iter_excerpt_contents(symbols, excerpts, finder.window), pa.binary()
        )
        yield from table.append_column("content", contents).to_batches()


def _split_skewed_anchors(
    finder: RepeatFinder, excerpts: DataFrame
) -> Iterator[DataFrame]:
    """Yield DataFrames of deduplicated excerpts that together cover every window, with a bounded count per anchor."""
    skew_threshold = SKEW_THRESHOLD_ROWS.of(excerpts.sparkSession)
    max_anchor_offset = finder.window - finder.anchor_width
    position_aggs = [F.min(name).alias(name) for name in (*_RUN, "anchor", "lead")]
    while True:
        excerpts = materialize_to_parquet(
            excerpts.groupBy("content").agg(
                *position_aggs, F.sum("copies").alias("copies")
            ),
            "excerpts",
        )
        skewed_anchors = materialize_to_parquet(
            excerpts.groupBy("anchor").count().where(F.col("count") > skew_threshold),
            "crowded-anchors",
        )
        if not max_anchor_offset or not skewed_anchors.count():
            yield excerpts
            return
        excerpts = lookup_join(excerpts, skewed_anchors, "anchor", _RUN)
        yield excerpts.where("count IS NULL").drop("count")
        max_anchor_offset //= 8
        split_fn = partial(_split_excerpts, finder, finder.window - max_anchor_offset)
        excerpts = excerpts.where("count IS NOT NULL").mapInArrow(
            split_fn, _EXCERPT_FIELDS
        )


def _find_unique_runs(finder: RepeatFinder, shard: pa.Table) -> pa.Table:
    """Return the runs of windows that occur only once. Only excerpts that share an anchor need to be compared."""
    window_counts = shard["windows"].to_numpy()
    _, anchor_ids, anchor_counts = np.unique(
        shard["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_unique = np.repeat(shard["copies"].to_numpy() == 1, window_counts)
    if (shares_anchor := anchor_counts[anchor_ids] > 1).any():
        is_unique[np.repeat(shares_anchor, window_counts)] &= ~finder.repeated(
            shard.filter(shares_anchor)
        )
    starts, ends = find_true_runs(is_unique, lengths_to_offsets(window_counts))
    return _build_runs_table(
        shard, lengths_to_offsets(window_counts), starts, ends - starts
    )


def with_repeat_flags(docs: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Return ``doc_id``, binary ``text`` and ``verdicts``: candidate and unique runs for :func:`repeated_symbol_mask`."""
    texts = select_text_bytes(docs)
    candidates = apply_with_hits(
        texts,
        finder.anchors,
        finder.bytes_per_anchor,
        partial(_find_candidate_excerpts, finder),
        _EXCERPT_FIELDS,
    )
    candidates = materialize_to_parquet(candidates, "suspects")
    excerpts = reduce(
        DataFrame.unionByName,
        _split_skewed_anchors(finder, candidates.where("copies IS NOT NULL")),
    )
    scaled_bytes = excerpts.agg(F.sum(F.length("content")) * _SHARDS_PER_GROUP).first()[
        0
    ]
    shard_id = hash_bucket(
        group_count(scaled_bytes, GROUP_BYTES.of(docs.sparkSession)), "anchor"
    )
    shards = excerpts.withColumn("shard", shard_id).groupBy("shard")
    unique_runs = shards.applyInArrow(
        lambda shard: _find_unique_runs(finder, shard), _RUN_FIELDS
    ).withColumn("lone", F.lit(True))
    candidate_runs = candidates.where("copies IS NULL").select(
        *_RUN, F.lit(False).alias("lone")
    )
    repeat_flags = F.collect_set(F.struct("first", "windows", "lone")).alias("verdicts")
    return texts.join(
        candidate_runs.unionByName(unique_runs).groupBy(*KEY_COLUMNS).agg(repeat_flags),
        KEY_COLUMNS,
        "left",
    ).drop(*KEY_COLUMNS)


def repeated_symbol_mask(
    repeat_flags: pa.ListArray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the symbols in a batch of texts that are covered by a repeated window."""
    run_starts, window_counts, is_unique = (
        field.to_numpy(zero_copy_only=False)
        for field in repeat_flags.flatten().flatten()
    )
    run_starts = run_starts + np.repeat(
        bounds[:-1], repeat_flags.value_lengths().fill_null(0)
    )
    candidate_mask, unique_mask = (
        coverage_mask(run_starts[mask], (run_starts + window_counts)[mask], bounds[-1])
        for mask in (~is_unique, is_unique)
    )
    starts, ends = find_true_runs(candidate_mask & ~unique_mask, bounds)
    return coverage_mask(starts, ends + window - 1, bounds[-1])
