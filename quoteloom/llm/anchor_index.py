"""A distributed index of anchors, the hashes that the repeat detectors use to identify duplicated text.

There can be one probe per word in the corpus, so probes must be compact. Documents are hash-partitioned into groups
and anchors into buckets. Each group sends each distinct anchor once, as four bytes without a position, and the bucket
returns the hits. An anchor therefore costs its bucket four bytes per group, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.blocks import (
    PackedStrings,
    isin_sorted,
    iter_blocks,
    find_group_starts,
    segment_ids,
)
from quoteloom.llm.cluster import GROUP_BYTES, hash_bucket, group_count
from quoteloom.llm.corpus import KEY_COLUMNS

AnchorExtractor = Callable[[PackedStrings], tuple[np.ndarray, np.ndarray]]
HitPredicate = Callable[[np.ndarray], np.ndarray]

# An entry packs 30 bits of the anchor hash with these two flags. The bucket ID supplies additional hash bits.
_INDEXED, _TWICE = 1, 2
_HASH_MASK = 0xFFFFFFFC

# Per-row overhead within a group, excluding the text.
_ROW_BYTES = 32


def _compute_slots(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each anchor's bucket ID into the upper 32 bits and its entry, without flags, into the lower 32."""
    return ((anchors >> 32) % num_buckets << 32) | (anchors & _HASH_MASK)


def _serialize_by_destination(
    values: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Serialize values, already sorted by destination, into one binary payload per destination."""
    starts = find_group_starts(destinations)
    payloads = PackedStrings(
        values.view(np.uint8), np.append(starts, len(values)) * values.itemsize
    )
    return destinations[starts].astype(np.int64), payloads.to_arrow()


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Sort and deduplicate entries by anchor, combining their flags and setting ``_TWICE`` on repeated anchors."""
    entries = np.sort(entries)
    starts = find_group_starts(entries >> 2)
    merged = np.bitwise_or.reduceat(entries, starts)
    merged[np.diff(starts, append=len(entries)) > 1] |= _TWICE
    return merged


def _build_probes(
    texts: pa.Table, extract_anchors: AnchorExtractor, num_buckets: int
) -> pa.Table:
    """Serialize a group's distinct anchors into one payload per bucket."""
    anchors = (
        extract_anchors(PackedStrings.of(block["text"]))
        for block in iter_blocks(texts.to_batches())
    )
    entries = _merge_entries(
        np.concatenate(
            [
                _compute_slots(hashes, num_buckets) | indexed
                for hashes, indexed in anchors
            ]
        )
    )
    bucket_ids, payloads = _serialize_by_destination(
        entries.astype(np.uint32), entries >> 32
    )
    return pa.table(
        {
            "bucket": bucket_ids,
            "group": np.full(len(bucket_ids), texts["group"][0].as_py()),
            "entries": payloads,
        }
    )


def _find_hits(probes: pa.Table) -> pa.Table:
    """For each group that probed this bucket, return its slots that are indexed and occur at least twice."""
    payloads = PackedStrings.of(probes["entries"])
    entries = payloads.data.view(np.uint32)
    index = _merge_entries(entries)
    is_hit = isin_sorted(entries >> 2, index[(index & 3) == (_INDEXED | _TWICE)] >> 2)
    slots = (entries[is_hit] & _HASH_MASK).astype(np.uint64) | (
        probes["bucket"][0].as_py() << 32
    )
    probe_indices, hits = _serialize_by_destination(
        slots, segment_ids(payloads.bounds // entries.itemsize)[is_hit]
    )
    return pa.table({"group": probes["group"].take(probe_indices), "hits": hits})


def _cap_duplicate_rows(texts: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Cap duplicate rows to limit group skew, and return the rows with their estimated size in bytes.

    Duplicate rows share a key, so they hash to the same group. Two copies produce the same hits as any larger number,
    so if one key's extra copies exceed ``group_bytes``, all extra copies are dropped map-side.
    """
    row_bytes = F.max(F.length("text").cast("long")) + _ROW_BYTES
    key_stats = texts.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("rows"), row_bytes.alias("length")
    )
    required_bytes = F.least("rows", F.lit(2)) * F.col("length")
    excess_bytes = (F.col("rows") - 2) * F.col("length")
    total_bytes, max_excess_bytes = (
        key_stats.agg(F.sum(required_bytes), F.max(excess_bytes)).fillna(0).first()
    )
    if max_excess_bytes > group_bytes:
        row_number = F.row_number().over(
            Window.partitionBy(*KEY_COLUMNS).orderBy("doc_id")
        )
        texts = (
            texts.withColumn("repeat", row_number).where("repeat <= 2").drop("repeat")
        )
    return texts, total_bytes


def apply_with_hits(
    texts: DataFrame,
    extract_anchors: AnchorExtractor,
    spacing: int,
    func: Callable[[pa.Table, HitPredicate], pa.Table],
    schema: str,
) -> DataFrame:
    """Index and probe the anchors of all texts, then call ``func`` with each group and its hit predicate.

    ``extract_anchors`` returns a block's hashes, about one per ``spacing`` bytes, and whether each is indexed or
    probe-only. A hit is an anchor that is indexed somewhere and occurs at least twice. The predicate has no false
    negatives and a false positive rate of about 0.1% at any corpus size. Heavily duplicated rows are capped at two
    copies.
    """
    group_bytes = GROUP_BYTES.of(texts.sparkSession)
    texts, total_bytes = _cap_duplicate_rows(texts, group_bytes)
    num_buckets = group_count(4 * total_bytes // spacing, group_bytes)

    def group_texts():
        return texts.select(
            hash_bucket(group_count(total_bytes, group_bytes), *KEY_COLUMNS).alias(
                "group"
            ),
            *KEY_COLUMNS,
            "text",
        ).groupBy("group")

    def apply_to_group(group: pa.Table, group_hits: pa.Table) -> pa.Table:
        slots = np.sort(PackedStrings.of(group_hits["hits"]).data.view(np.uint64))
        return func(
            group,
            lambda hashes: isin_sorted(_compute_slots(hashes, num_buckets), slots),
        )

    probes = group_texts().applyInArrow(
        lambda group: _build_probes(group, extract_anchors, num_buckets),
        "bucket long, group long, entries binary",
    )
    hits = probes.groupBy("bucket").applyInArrow(
        lambda bucket: _find_hits(bucket), "group long, hits binary"
    )
    return (
        group_texts()
        .cogroup(hits.groupBy("group"))
        .applyInArrow(apply_to_group, schema)
    )
