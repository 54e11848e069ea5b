"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint is mapped to a vector of Hamming distances to a fixed set of fingerprints, the pivots. By the triangle
inequality, the difference between two vectors in any coordinate is a lower bound on the distance between their
fingerprints. This prunes nearly all pairs; the remaining candidates are verified by exact Hamming distance.

A single table over all fingerprints would take quadratic time, so there is one per bucket (the ``cell`` column). The
bits are split into ``max_distance + 1`` bands, so two near-duplicates agree on at least one band and share its bucket.
A skewed bucket is split again on the bits that vary within it, so no pair is missed and table size does not grow with
the corpus. Pairs are never materialized as rows: each task emits only enough edges to connect the components it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.blocks import (
    PackedStrings,
    PackedWords,
    lengths_to_offsets,
    map_blocks,
    segment_ids,
    expand_ranges,
)
from quoteloom.llm.cluster import (
    SKEW_THRESHOLD_ROWS,
    GROUP_BYTES,
    hash_bucket,
    group_count,
    lookup_join,
    salted_lookup_join,
    materialize_to_parquet,
)
from quoteloom.llm.components import find_connected_components
from quoteloom.llm.corpus import (
    KEY_COLUMNS,
    KEY_FIELDS,
    restore_source_columns,
    select_text_bytes,
    with_source_columns,
)
from quoteloom.operators.forest import find_spanning_edges

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Rows of a Hadamard matrix: any two differ in half their bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(64))
        for row in range(1, 64, 2)
    ],
    np.uint64,
)
_PIVOTS_PER_STEP = 8
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = PackedWords.split(PackedStrings.of(pc.ascii_lower(texts.view(pa.string()))))
    word_counts = np.diff(words.first)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_ids = segment_ids(lengths_to_offsets(shingle_counts))
    shingle_starts = expand_ranges(words.first[:-1], shingle_counts)
    starts = words.bounds[shingle_starts]
    ends = (
        words.bounds[shingle_starts + np.minimum(word_counts, shingle_words)[text_ids]]
        - 1
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(data[start:end], SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each row's 64-bit SimHash ``fingerprint``: the bits set in over half its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle, and a
    text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_block(block: pa.RecordBatch) -> dict:
        ids = {name: block[name] for name in ("doc_id", *KEY_COLUMNS)}
        return {
            **ids,
            "fingerprint": _compute_simhashes(
                block["text"].cast(pa.binary()), shingle_words
            ),
        }

    return map_blocks(
        select_text_bytes(docs),
        fingerprint_block,
        f"doc_id long, {KEY_FIELDS}, fingerprint long",
    )


def find_candidate_pairs(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of same-bucket pairs whose distances to every pivot differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot and compared at increasing lags while that distance stays in
    range, so no iteration holds more pairs than there are rows.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    sort_keys = (
        np.unique(bucket_ids, return_inverse=True)[1] * 256 + pivot_distances[:, 0]
    )
    order = np.argsort(sort_keys)
    upper_bounds = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, "right"
    )
    active_rows, lag = np.arange(len(fingerprints)), 1
    while (
        active_rows := active_rows[active_rows + lag < upper_bounds[active_rows]]
    ).size:
        a = order[active_rows]
        b = order[active_rows + lag]
        for pivot_start in range(0, len(PIVOTS), _PIVOTS_PER_STEP):
            distances = pivot_distances[:, pivot_start : pivot_start + _PIVOTS_PER_STEP]
            in_range = np.abs(distances[a] - distances[b]).max(axis=1) <= max_distance
            a, b = a[in_range], b[in_range]
        yield a, b
        lag += 1


def _build_component_edges(bucketed: pa.Table, max_distance: int) -> pa.Table:
    """Verify the candidate pairs in these buckets and link each fingerprint to the smallest in its local component."""
    fingerprints = bucketed["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    labels = np.arange(len(nodes))
    for a, b in find_candidate_pairs(
        fingerprints, bucketed["cell"].to_numpy(), max_distance
    ):
        should_merge = (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        ) & (labels[node_ids[a]] != labels[node_ids[b]])
        if should_merge.any():
            labels = find_spanning_edges(
                labels[node_ids[a[should_merge]]],
                labels[node_ids[b[should_merge]]],
                len(nodes),
            )[1][labels]
    _, min_node_ids, labels = np.unique(labels, return_index=True, return_inverse=True)
    return pa.table({"a": nodes, "b": nodes[min_node_ids[labels]]}).filter(
        pc.field("a") != pc.field("b")
    )


def _bucket_masks(varying_bits: Column, num_bands: int) -> Column:
    """Return ``num_bands`` bitmasks, each selecting all constant bits and every ``num_bands``-th varying bit."""
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.call_function("shiftleft", F.expr("1L"), i),
    )
    bits = F.filter(bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, position: position % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)


def _bucket_fingerprints(nodes: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Assign distinct fingerprints to buckets of bounded size so that any two within ``max_distance`` share a bucket."""
    num_bands = max_distance + 1

    def assign_buckets(df: DataFrame) -> DataFrame:
        df = df.select("fingerprint", F.explode("masks").alias("mask"))
        bucket_id = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        return df.select("fingerprint", bucket_id.alias("cell"))

    band_masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    bucketed = assign_buckets(
        nodes.withColumn("masks", F.lit(band_masks.view(np.int64)))
    )
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        skewed_buckets = bucket_stats.where(
            (F.col("size") > SKEW_THRESHOLD_ROWS.of(nodes.sparkSession))
            & (F.bit_count("varying") >= num_bands)
        )
        skewed_buckets = materialize_to_parquet(
            skewed_buckets.select(
                "cell", _bucket_masks(F.col("varying"), num_bands).alias("masks")
            ),
            "crowded-cells",
        )
        if not skewed_buckets.count():
            yield bucketed
            return
        bucketed = lookup_join(bucketed, skewed_buckets, "cell", ["fingerprint"])
        yield bucketed.where("masks IS NULL").drop("masks")
        bucketed = materialize_to_parquet(assign_buckets(bucketed).distinct(), "cells")


def _find_connected_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and the ``root`` of its connected component."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *KEY_COLUMNS)
    ).alias("first")
    nodes = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(first_row), "distinct-fingerprints"
    )
    bucketed = reduce(DataFrame.unionByName, _bucket_fingerprints(nodes, max_distance))
    num_groups = group_count(
        bucketed.count() * 2 * len(PIVOTS), GROUP_BYTES.of(fingerprints.sparkSession)
    )
    grouped = bucketed.withColumn("group", hash_bucket(num_groups, "cell")).groupBy(
        "group"
    )
    roots = find_connected_components(
        grouped.applyInArrow(
            lambda table: _build_component_edges(table, max_distance), "a long, b long"
        )
    )
    nodes = nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return nodes.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. This includes fingerprint 0,
    which is assigned to texts with no words. A component whose IDs are all null has a null ``component_id``.
    """
    fingerprints = materialize_to_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    nodes = materialize_to_parquet(
        _find_connected_components(fingerprints, max_distance), "components"
    )
    component_ids = nodes.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled_nodes = salted_lookup_join(
        nodes.drop("first"), component_ids, "root", ["fingerprint"]
    )
    return salted_lookup_join(
        fingerprints, labeled_nodes, "fingerprint", KEY_COLUMNS
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with the smallest ID, breaking ties by hash."""
    nodes = _find_connected_components(
        compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = (
        nodes.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    df = with_source_columns(docs).join(
        representatives.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("doc_id"))
    return restore_source_columns(
        df.withColumn("copy", row_number).where("copy = 1"), docs
    )
