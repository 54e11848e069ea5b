"""Best-fit decreasing packing of tokenized documents into training sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed in one task. Dual feasible functions
give a lower bound on its sequence count. A partition that meets its bound is optimal and final. In the others,
sequences with remaining capacity are repartitioned, so that partitions exchange documents, and then repacked.
A new packing is accepted only if it uses no more sequences than the old one, so no exchange makes the result worse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.blocks import (
    PackedStrings,
    lengths_to_offsets,
    find_group_starts,
    map_blocks,
    segment_ids,
    expand_ranges,
)
from quoteloom.llm.cluster import hash_bucket, group_count, materialize_to_parquet
from quoteloom.llm.corpus import select_text_bytes
from quoteloom.llm.merges import ID_TYPE
from quoteloom.llm.word_encoder import ENCODING_BLOCK_BYTES, WordEncoder

SEQUENCE_CAPACITY = 2048
PIECES_PER_PARTITION = 50_000
EXCHANGE_ROUNDS = 4

_PLACEMENT_FIELDS = "item long, length long, sequence_id long, offset long, room long, partition long, gap long"


def _pieces(
    block: pa.RecordBatch, encoder: WordEncoder, capacity: int, end_id: int
) -> dict:
    encoded = encoder.encode(PackedStrings.of(block["text"]))
    ids = np.insert(
        encoded.data.view(ID_TYPE), encoded.bounds[1:] // ID_TYPE.itemsize, end_id
    )
    n_tokens = np.diff(encoded.bounds) // ID_TYPE.itemsize + 1
    n_pieces = -(-n_tokens // capacity)
    doc_index = segment_ids(lengths_to_offsets(n_pieces))
    piece_index = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    lengths = np.minimum(ends, capacity)
    pieces = PackedStrings(
        ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
    ).to_arrow()
    return {
        "doc_id": block["doc_id"].take(doc_index),
        "piece": piece_index,
        "start": ends - lengths,
        "length": lengths,
        "ids": pieces,
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split it if it exceeds ``capacity``. Only the first piece can be short.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length`` and
    its ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only ``end_id``.
    """
    tokenize_block = partial(
        _pieces, encoder=WordEncoder(tokenizer_path), capacity=capacity, end_id=end_id
    )
    schema = "doc_id long, piece long, start long, length long, ids binary"
    return map_blocks(
        select_text_bytes(docs).select("doc_id", "text"),
        tokenize_block,
        schema,
        ENCODING_BLOCK_BYTES,
    )


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins of capacity ``len(counts) - 1`` needed for ``counts[n]`` pieces of length ``n``.

    A dual feasible function maps lengths so that pieces which fit together still do, which makes the mapped total a
    bound. Evaluates the families of Fekete and Schepers and of Carlier, Clautiaux and Moukrim for every parameter.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    best_bound = -(-(counts[lengths] @ lengths) // capacity)
    for k in range(1, capacity // 2 + 1):
        thresholded = np.where(
            lengths > capacity - k, capacity, np.where(lengths < k, 0, lengths)
        )
        quotient, remainder = np.divmod(lengths * (k + 1), capacity)
        staircase = np.where(remainder == 0, lengths * k, quotient * capacity)
        n_slots = capacity // k
        rounded_large = np.where(
            2 * lengths == capacity, n_slots, 2 * (n_slots - (capacity - lengths) // k)
        )
        rounded = np.where(2 * lengths < capacity, 2 * (lengths // k), rounded_large)
        for mapped_lengths, mapped_capacity in (
            (thresholded, capacity),
            (staircase, capacity * k),
            (rounded, 2 * n_slots),
        ):
            best_bound = max(
                best_bound, -(-(counts[lengths] @ mapped_lengths) // mapped_capacity)
            )
    return int(best_bound)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece, longest first, to the fullest bin that fits it, and return the bin indices."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_bitmask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_bitmask := free_space_bitmask >> length:
            free_space = length + (fit_bitmask & -fit_bitmask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitmask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = n_bins
            n_bins = n_bins + 1
        bins[piece_index] = bin_index
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_bitmask |= 1 << (free_space - length)
    return bins


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack pieces that already have a ``sequence_id``. Each sequence takes the ``item`` of its first piece as id."""
    pieces = pieces.sort_by("item")
    item_ids = pieces["item"].to_numpy()
    lengths = pieces["length"].to_numpy()
    previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)
    order = np.lexsort((-lengths, bins))
    item_ids = item_ids[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = find_group_starts(bins)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": item_ids[bin_starts][bins],
            "offset": offsets[:-1] - offsets[bin_starts][bins],
            "room": capacity - np.add.reduceat(lengths, bin_starts)[bins],
            "partition": pieces["partition"],
            "gap": np.full(
                len(item_ids),
                len(bin_starts)
                - lower_bound(np.bincount(lengths, minlength=capacity + 1)),
            ),
        }
    )


@dataclass(frozen=True)
class PackingResult:
    """The ``placements`` of all pieces, and the ``certificates`` that bound their optimality gap.

    ``certificates`` has one row per ``exchange`` (0 is the initial packing) and ``partition``, with the number of
    ``sequences`` used and a ``lower_bound`` on that number for any packing of the partition's pieces.
    """

    placements: DataFrame
    certificates: DataFrame


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = EXCHANGE_ROUNDS,
) -> PackingResult:
    """Assign every row a ``sequence_id`` and an ``offset``, so that the pieces of each sequence are contiguous.

    Each row is one piece, including duplicates, and keeps its other columns; existing ``sequence_id`` or ``offset``
    columns are replaced. A ``length`` that is null, negative or above ``capacity`` raises an error. Exchanges stop when
    at most one partition is still above its lower bound, when a round saves nothing, or after ``exchanges`` rounds.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(0, capacity), F.col("length").cast("long"))
    length = length.otherwise(
        F.raise_error(f"A piece must have from 0 to {capacity} tokens.")
    )
    item_columns = (
        F.monotonically_increasing_id().alias("item"),
        length.alias("length"),
        F.struct("*").alias("row"),
    )
    items = materialize_to_parquet(pieces.select(*item_columns), "pieces")

    pending = items.select("item", "length", F.col("item").alias("sequence_id"))
    n_pending = items.count()
    finalized = []
    certificates = []
    n_prev_sequences = n_pending + 1
    for exchange in range(exchanges + 1):
        partition_id = hash_bucket(
            group_count(n_pending, partition_pieces), "sequence_id", F.lit(exchange)
        )
        partitions = pending.withColumn("partition", partition_id).groupBy("partition")
        packed = materialize_to_parquet(
            partitions.applyInArrow(
                lambda table: _pack_partition(table, capacity), _PLACEMENT_FIELDS
            ),
            "packed",
        )
        is_open = (F.col("gap") > 0) & (F.col("room") > 0)
        is_first = F.col("item") == F.col("sequence_id")
        finalized.append(packed.where(~is_open))
        pending = packed.where(is_open)
        certificates.append(
            packed.groupBy(F.lit(exchange).alias("exchange"), "partition").agg(
                F.count_if(is_first).alias("sequences"),
                (F.count_if(is_first) - F.max("gap")).alias("lower_bound"),
            )
        )
        open_partition = F.when(is_open, F.col("partition"))
        n_sequences, n_pending, n_open_sequences, has_multiple_open_partitions = (
            packed.agg(
                F.count_if(is_first),
                F.count_if(is_open),
                F.count_if(is_open & is_first),
                F.min(open_partition) < F.max(open_partition),
            ).first()
        )
        if not has_multiple_open_partitions or n_sequences == n_prev_sequences:
            break
        n_prev_sequences = n_open_sequences

    assignments = reduce(DataFrame.unionByName, [*finalized, pending]).select(
        "item", "sequence_id", "offset"
    )
    placements = items.join(assignments, "item").select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(placements, reduce(DataFrame.unionByName, certificates))


def sequences(placements: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows with ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    packed = placements.groupBy("sequence_id").agg(pieces)
    metadata_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return packed.select("sequence_id", ids.alias("ids"), *metadata_columns)
