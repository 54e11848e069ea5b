"""Document selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Two hashed bag-of-n-grams models are fitted: a target model on high-quality examples and a raw model on the whole
corpus. A document's weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.

The features are unigrams and bigrams of words and of word shapes. Words distinguish topics and languages. Shapes
distinguish prose from all-caps text, menus and repeated words, even when the words are too rare to have been seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.blocks import (
    PackedStrings,
    PackedWords,
    iter_blocks,
    map_blocks,
    mix64,
    segment_ids,
)
from quoteloom.llm.cluster import materialize_to_parquet
from quoteloom.llm.corpus import (
    KEY_COLUMNS,
    KEY_FIELDS,
    select_text_bytes,
    sample_per_label,
    exclude_documents,
)

EXAMPLES_PER_LABEL = 20_000
NUM_BUCKETS = 2**13

# Log weights of longer texts are normalized to this many words, so that length does not dominate the score.
SCORED_WORDS = 128

_NUM_NGRAM_TYPES = 4
_PSEUDO_COUNT = 5.0
_KEY_STEPS = 2**32
_SELECTION_BINS = 4096

# Maps each byte to its character class in a word shape. Punctuation maps to itself.
_BYTE_SHAPE_LOOKUP = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_LOOKUP[ord("a") : ord("z") + 1] = _BYTE_SHAPE_LOOKUP[0x80:] = ord("a")
_BYTE_SHAPE_LOOKUP[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_LOOKUP[ord("0") : ord("9") + 1] = ord("0")


def _hash_ngrams(words: PackedWords) -> np.ndarray:
    """Return the hash bucket of the n-gram ending at each word, with one row per n-gram type.

    A word shape encodes the character classes of the first and last byte, and whether the word equals the previous one.
    """

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[words.first] = 0
        return shifted[:-1]

    word_hash = words.hashes()
    first_class = _BYTE_SHAPE_LOOKUP[words.data[words.bounds[:-1]]]
    last_class = _BYTE_SHAPE_LOOKUP[words.data[words.bounds[1:] - 2]]
    shape_hash = mix64(
        first_class << 9 | last_class << 1 | (word_hash == lag(word_hash))
    )
    hashes = np.stack(
        [
            word_hash,
            mix64(word_hash + 3 * lag(word_hash)),
            shape_hash,
            mix64(shape_hash + 3 * lag(shape_hash)),
        ]
    )
    return (hashes % NUM_BUCKETS).view(np.int64) + NUM_BUCKETS * np.arange(
        _NUM_NGRAM_TYPES
    )[:, None]


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all documents. The counts form an unnormalized generative model."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_NGRAM_TYPES * NUM_BUCKETS, np.int64)
        for block in iter_blocks(batches):
            counts += np.bincount(
                _hash_ngrams(
                    PackedWords.split(PackedStrings.of(block["text"]))
                ).ravel(),
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = (
        select_text_bytes(docs)
        .select("text")
        .mapInArrow(count_partition, "bucket long, count long")
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(),
        totals["count"].to_numpy(),
        _NUM_NGRAM_TYPES * NUM_BUCKETS,
    )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to raw probability. Smoothing keeps low-count buckets near 0."""
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Compute each row's ``log_weight``, which is null if the text has no words."""

    def score_block(block: pa.RecordBatch) -> dict:
        words = PackedWords.split(PackedStrings.of(block["text"]))
        n_words = np.diff(words.first)
        log_ratio_sums = np.bincount(
            segment_ids(words.first),
            log_ratios[_hash_ngrams(words)].sum(axis=0),
            len(block),
        )
        log_weights = pa.array(
            log_ratio_sums * SCORED_WORDS / np.maximum(n_words, SCORED_WORDS),
            mask=n_words == 0,
        )
        return {
            **{name: block[name] for name in ("doc_id", *KEY_COLUMNS)},
            "log_weight": log_weights,
        }

    return map_blocks(
        select_text_bytes(docs),
        score_block,
        f"doc_id long, {KEY_FIELDS}, log_weight double",
    )


def _find_top_k_threshold(df: DataFrame, value: Column, k: int) -> int:
    """Find an integer threshold that only the top ``k`` values and their ties reach, by refining a histogram."""
    low, high, count = df.agg(F.min(value), F.max(value), F.count(value)).first()
    while k < count and low < high:
        bin_width = (high - low) // _SELECTION_BINS + 1
        bin_start = value - (value - low) % bin_width
        for low, count in sorted(
            df.where(value.between(low, high)).groupBy(bin_start).count().collect()
        )[::-1]:
            if k <= count:
                break
            k -= count
        high = min(high, low + bin_width - 1)
    return low or 0


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Flag the top ``k`` rows by ``log_weight`` plus Gumbel noise as ``kept``. Expects a materialized DataFrame.

    The noise is a hash of the row key, so task retries are deterministic. Duplicate rows tie and are kept together.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*KEY_COLUMNS, F.lit(seed)), 12) + 0.5
    ) / 2**52
    weights = weights.withColumn(
        "sampling_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    quantized_key = F.floor(F.col("sampling_key") * _KEY_STEPS)
    is_top_k = (
        quantized_key >= _find_top_k_threshold(weights, quantized_key, k)
        if k > 0
        else F.lit(False)
    )
    return weights.withColumn("kept", F.coalesce(is_top_k, F.lit(False)))


def _find_weight_threshold(examples: pa.Table) -> float:
    """Find the log weight threshold that separates positive from negative examples with the fewest errors."""
    examples = examples.sort_by([("log_weight", "ascending"), ("label", "descending")])
    log_weights = examples["log_weight"].to_numpy()
    labels = examples["label"].to_numpy()
    n_rejected = np.argmin(np.cumsum(np.append(0, 2 * labels - 1)))
    return (
        float(log_weights[n_rejected - 1 : n_rejected + 1].mean())
        if n_rejected and labels.any()
        else -np.inf
    )


def select_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    k: int | None = None,
    seed: int = 0,
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> DataFrame:
    """Sample ``k`` documents and return each row's ``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` flag.

    The target model is fitted on at most ``examples_per_label`` documents labelled 1, the raw model on all documents.
    By default ``k`` is the number of documents that reach a weight threshold fitted on up to that many examples per
    label; if either label has no examples, all of them count. A text without words has a null weight and is never kept.
    """
    examples = F.broadcast(
        materialize_to_parquet(
            sample_per_label(labels, label_column, examples_per_label), "examples"
        )
    )
    target_docs = select_text_bytes(docs).join(
        examples.where("label = 1"), "doc_id", "left_semi"
    )
    weights = materialize_to_parquet(
        compute_log_weights(
            docs, compute_log_ratios(count_ngrams(target_docs), count_ngrams(docs))
        ),
        "weights",
    )
    if k is None:
        scored_docs = weights.where("log_weight IS NOT NULL")
        scored_examples = (
            scored_docs.join(examples, "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("log_weight").alias("log_weight"))
        )
        k = scored_docs.where(
            F.col("log_weight") >= _find_weight_threshold(scored_examples.toArrow())
        ).count()
    return gumbel_top_k(weights, k, seed)


def filter_by_importance(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows sampled by :func:`select_by_importance`, with all their columns."""
    return exclude_documents(
        docs, select_by_importance(docs, labels, **options).where("NOT kept")
    )
