"""Byte-pair encoding and decoding, with duplicate chunks encoded only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs. Chunks that occur more
than once in the corpus are encoded once, and their token IDs are joined back to the documents containing them. Chunk
boundaries can fall anywhere, usually mid-word, so each one is repaired by re-encoding a growing window around it until
the new IDs match the old ones at both ends. The result is identical to tokenizing the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.blocks import (
    RollingHash,
    PackedStrings,
    lengths_to_offsets,
    map_blocks,
    segment_ids_at,
    expand_ranges,
)
from quoteloom.llm.cluster import (
    has_skewed_key,
    salted_lookup_join,
    materialize_to_parquet,
)
from quoteloom.llm.corpus import KEY_COLUMNS, KEY_FIELDS, select_text_bytes
from quoteloom.llm.merges import ID_TYPE
from quoteloom.llm.word_encoder import ENCODING_BLOCK_BYTES, WordEncoder

CHUNK_BYTES = 512

_HASH_WINDOW_BYTES = 32
_COMPRESSED_BLOCK_BYTES = ENCODING_BLOCK_BYTES // 2
_ENCODED_FIELDS = "doc_id long, ids array<int>, n_chunks long, n_reused long"
# Keys are never null. Declaring that avoids a null filter on the inner join, so both joins can reuse one shuffle.
_TEXT_FIELDS = "doc_id long, key_id long not null, key_text long not null, text binary"


def find_chunk_offsets(
    texts: PackedStrings, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the chunk start offsets, followed by the final end offset. Text boundaries are always included.

    A chunk starts where the hash of the following window is below a threshold. Candidates inside a UTF-8 character
    are skipped. To avoid fragmenting repetitive text, a candidate must also be separated from the previous one by at
    least one hash window and one word end.
    """
    candidates = np.flatnonzero(
        RollingHash(texts.data).windows(_HASH_WINDOW_BYTES)
        <= (2**64 - 1) // chunk_bytes
    )
    window_fits = (
        candidates + _HASH_WINDOW_BYTES
        <= texts.bounds[segment_ids_at(texts.bounds, candidates) + 1]
    )
    candidates = np.union1d(
        candidates[window_fits & (texts.data[candidates] & 0xC0 != 0x80)], texts.bounds
    )
    word_ends = np.flatnonzero((texts.data[1:] == 32) & (texts.data[:-1] > 32)) + 1
    has_min_gap = (np.diff(candidates) >= _HASH_WINDOW_BYTES) & (
        np.diff(np.searchsorted(word_ends, candidates)) > 0
    )
    return np.union1d(candidates[1:][has_min_gap], texts.bounds)


def _locate_and_hash_chunks(block: pa.RecordBatch, chunk_bytes: int) -> dict:
    texts = PackedStrings.of(block["text"])
    offsets = find_chunk_offsets(texts, chunk_bytes)
    row_indices = segment_ids_at(texts.bounds, offsets[:-1])
    digests = [
        hashlib.sha256(chunk).digest()[:16]
        for chunk in PackedStrings(texts.data, offsets).to_list()
    ]
    keys = {name: block[name].take(row_indices) for name in KEY_COLUMNS}
    locations = {
        "start": offsets[:-1] - texts.bounds[row_indices],
        "length": np.diff(offsets),
    }
    return {**keys, **locations, "digest": pa.array(digests, pa.binary())}


def _encode_ranges(
    encoder: WordEncoder, texts: PackedStrings, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return encoder.encode(
        PackedStrings(
            texts.data[expand_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
    ).to_list()


def _flatten_chunks(
    block: pa.RecordBatch, texts: PackedStrings
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened ``chunks`` column and each chunk's start offset in ``texts``."""
    chunks = block["chunks"].flatten()
    text_starts = np.repeat(
        texts.bounds[:-1], block["chunks"].value_lengths().fill_null(0)
    )
    return chunks, text_starts + chunks.field("start").to_numpy()


def _compress_values(values: Iterable[bytes], itemsize: int = 1) -> pa.Array:
    """Byte-shuffle each buffer of ``itemsize``-byte numbers into byte planes, then compress it with Zstandard.

    Spark's fast shuffle codec would shrink text by a third and token IDs very little; this more than halves both.
    """
    byte_planes = (
        np.frombuffer(value, np.uint8).reshape(-1, itemsize).tobytes("F")
        for value in values
    )
    return pa.array(map(zstandard.ZstdCompressor().compress, byte_planes), pa.binary())


def _decompress_values(values: pa.Array, itemsize: int = 1) -> list[bytes]:
    byte_planes = map(
        zstandard.ZstdDecompressor().decompress, PackedStrings.of(values).to_list()
    )
    return [
        np.frombuffer(value, np.uint8).reshape(itemsize, -1).tobytes("F")
        for value in byte_planes
    ]


def _compress_texts(block: pa.RecordBatch) -> dict:
    id_columns = {name: block[name] for name in ("doc_id", *KEY_COLUMNS)}
    return {
        **id_columns,
        "text": _compress_values(PackedStrings.of(block["text"]).to_list()),
    }


def _decompress_texts(block: pa.RecordBatch) -> PackedStrings:
    return PackedStrings.of(pa.array(_decompress_values(block["text"]), pa.binary()))


def _encode_shared_chunks(encoder: WordEncoder, block: pa.RecordBatch) -> dict:
    texts = _decompress_texts(block)
    chunks, starts = _flatten_chunks(block, texts)
    token_ids = _encode_ranges(
        encoder, texts, starts, starts + chunks.field("length").to_numpy()
    )
    return {
        "digest": chunks.field("digest"),
        "ids": _compress_values(token_ids, ID_TYPE.itemsize),
    }


def _compute_boundary_repairs(
    encoder: WordEncoder, texts: PackedStrings, offsets: np.ndarray
) -> dict[int, tuple[bytes, bytes, bytes]]:
    """Map each chunk that starts mid-text to the token IDs before and after that boundary, and their replacement."""
    word_bounds = encoder.word_bounds(texts)
    itemsize = ID_TYPE.itemsize
    repairs, pending, radius = {}, np.flatnonzero(~np.isin(offsets, texts.bounds)), 1
    while pending.size:
        boundaries = offsets[pending]
        text_starts = texts.bounds[segment_ids_at(texts.bounds, boundaries)]
        chunk_ends = offsets[pending + 1]
        starts = word_bounds.take(
            np.searchsorted(word_bounds, boundaries, "left") - radius, mode="clip"
        ).clip(min=text_starts)
        ends = word_bounds.take(
            np.searchsorted(word_bounds, boundaries, "right") + radius - 1, mode="clip"
        ).clip(max=chunk_ends)
        encodings = (
            _encode_ranges(encoder, texts, *span)
            for span in ((starts, boundaries), (boundaries, ends), (starts, ends))
        )
        candidates = zip(
            pending.tolist(), starts == text_starts, ends == chunk_ends, *encodings
        )
        for chunk, at_text_start, at_chunk_end, left, right, merged in candidates:
            if (at_text_start or merged[:itemsize] == left[:itemsize]) and (
                at_chunk_end or merged[-itemsize:] == right[-itemsize:]
            ):
                repairs[chunk] = left, right, merged
        pending, radius = (
            pending[[chunk not in repairs for chunk in pending.tolist()]],
            2 * radius,
        )
    return repairs


def _encode_block(
    encoder: WordEncoder, block: pa.RecordBatch, chunk_bytes: int
) -> dict:
    texts = _decompress_texts(block)
    offsets = find_chunk_offsets(texts, chunk_bytes)
    shared_chunks, starts = _flatten_chunks(block, texts)
    shared_indices = np.searchsorted(offsets, starts)
    unique_indices = np.setdiff1d(np.arange(len(offsets) - 1), shared_indices)
    ids_by_chunk = dict(
        zip(
            shared_indices.tolist(),
            _decompress_values(shared_chunks.field("ids"), ID_TYPE.itemsize),
        )
    )
    ids_by_chunk.update(
        zip(
            unique_indices.tolist(),
            _encode_ranges(
                encoder, texts, offsets[unique_indices], offsets[unique_indices + 1]
            ),
        )
    )

    repairs = _compute_boundary_repairs(encoder, texts, offsets)
    first_chunk = np.searchsorted(offsets, texts.bounds)
    token_ids, token_offsets = bytearray(), [0]
    for chunk in range(len(offsets) - 1):
        left, right, merged = repairs.get(chunk, (b"", b"", b""))
        token_ids[len(token_ids) - len(left) :] = (
            merged + ids_by_chunk[chunk][len(right) :]
        )
        token_offsets.append(len(token_ids) // ID_TYPE.itemsize)
    return {
        "doc_id": block["doc_id"],
        "ids": pa.ListArray.from_arrays(
            np.array(token_offsets, np.int32)[first_chunk],
            np.frombuffer(token_ids, "<i4"),
        ),
        "n_chunks": np.diff(first_chunk),
        "n_reused": block["chunks"].value_lengths().fill_null(0).cast(pa.int64()),
    }


def _with_shared_chunks(
    docs: DataFrame, encoder: WordEncoder, chunk_bytes: int
) -> DataFrame:
    """Return ``doc_id``, the compressed ``text`` and ``chunks``, the start and token IDs of each shared chunk.

    The texts are shuffled once for both joins: one extracts the shared chunks and the other attaches their token IDs.

    Duplicate rows share a key, so only one of them supplies chunks and all of them receive the same set. If a
    ``doc_id`` is skewed enough to overload a task in the first join, the rows are deduplicated before that join, at
    the cost of an extra shuffle.
    """
    is_skewed = has_skewed_key(select_text_bytes(docs), "doc_id")
    schema = f"{KEY_FIELDS}, start long, length long, digest binary"
    locations = materialize_to_parquet(
        map_blocks(
            select_text_bytes(docs),
            partial(_locate_and_hash_chunks, chunk_bytes=chunk_bytes),
            schema,
        ),
        "chunks",
    )
    texts = map_blocks(select_text_bytes(docs), _compress_texts, _TEXT_FIELDS)

    first_location = F.min(F.struct(*KEY_COLUMNS, "start", "length")).alias("place")
    shared_chunks = materialize_to_parquet(
        locations.groupBy("digest")
        .agg(first_location, F.count("*").alias("count"))
        .where("count > 1"),
        "shared",
    )
    chunks = F.collect_list(F.struct("start", "length", "digest")).alias("chunks")
    chunks_to_encode = (
        shared_chunks.select("digest", "place.*").groupBy(*KEY_COLUMNS).agg(chunks)
    )
    sources = (
        texts.dropDuplicates(KEY_COLUMNS).join(chunks_to_encode, KEY_COLUMNS)
        if is_skewed
        else texts.join(chunks_to_encode, KEY_COLUMNS).dropDuplicates(KEY_COLUMNS)
    )
    schema = "digest binary, ids binary"
    encoded_chunks = map_blocks(
        sources,
        partial(_encode_shared_chunks, encoder),
        schema,
        _COMPRESSED_BLOCK_BYTES,
    )

    reused_chunks = salted_lookup_join(
        locations, encoded_chunks, "digest", KEY_COLUMNS, counts=shared_chunks
    ).where("ids IS NOT NULL")
    # Grouping directly by KEY_COLUMNS would build the sets in the final join's tasks, using more memory and
    # preventing Spark from splitting skewed partitions.
    reused_chunks = reused_chunks.groupBy(F.struct(*KEY_COLUMNS).alias("key")).agg(
        F.collect_set(F.struct("start", "ids")).alias("chunks")
    )
    return texts.join(
        reused_chunks.select("key.*", "chunks"), KEY_COLUMNS, "left"
    ).drop(*KEY_COLUMNS)


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int, with_text: bool
) -> DataFrame:
    encoder = WordEncoder(tokenizer_path)

    def encode_block(block: pa.RecordBatch) -> dict:
        columns = _encode_block(encoder, block, chunk_bytes)
        return (
            columns | {"text": _decode_ids(encoder, columns["ids"])}
            if with_text
            else columns
        )

    schema = f"{_ENCODED_FIELDS}, text string" if with_text else _ENCODED_FIELDS
    return map_blocks(
        _with_shared_chunks(docs, encoder, chunk_bytes),
        encode_block,
        schema,
        _COMPRESSED_BLOCK_BYTES,
    )


def _decode_ids(encoder: WordEncoder, token_ids: pa.ListArray) -> pa.Array:
    sequences = token_ids.to_numpy(zero_copy_only=False)
    return pa.array(
        [
            encoder.tokenizer.decode(row.tolist(), skip_special_tokens=False)
            for row in sequences
        ],
        pa.string(),
    )


def encode(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_chunks`` and ``n_reused`` (shared chunk count).

    ``tokenizer_path`` points to a ``tokenizers`` library file. No special tokens are added, but any that appear in the
    text are encoded to their IDs. There is no truncation or padding. Null or empty text yields no IDs. ``chunk_bytes``
    is the mean chunk length and does not affect the IDs.
    """
    return _encode_documents(docs, tokenizer_path, chunk_bytes, with_text=False)


def round_trip(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the output of :func:`encode` plus the ``text`` that :func:`decode` would produce, in a single pass."""
    return _encode_documents(docs, tokenizer_path, chunk_bytes, with_text=True)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Keeps special tokens and skips null or unknown IDs."""
    encoder = WordEncoder(tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": _decode_ids(encoder, batch["ids"])}
            )

    token_ids = F.filter(
        F.coalesce(F.col("ids").cast("array<int>"), F.array()),
        lambda token_id: token_id >= 0,
    )
    df = encoded.select(F.col("doc_id").cast("long"), token_ids.alias("ids"))
    return df.mapInArrow(decode_batches, "doc_id long, text string")
