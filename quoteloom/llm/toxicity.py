"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on tagged tokens. Tags come from span annotations when available (:func:`tags_from_spans`). With
only document-level labels, a token is tagged if it or its stem is significantly overrepresented in toxic documents
(:func:`tags_from_labels`). At inference, forward-backward marginals identify the toxic spans, and a logistic
calibration curve maps their aggregate to a document score. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.descent import minimise
from quoteloom.llm.blocks import (
    RollingHash,
    PackedStrings,
    isin_sorted,
    lengths_to_offsets,
    coverage_mask,
    map_blocks,
    mix64,
    segment_ids,
    find_true_runs,
    build_span_lists,
)
from quoteloom.llm.cluster import materialize_to_parquet
from quoteloom.llm.corpus import (
    select_text_bytes,
    sample_per_label,
    source_column,
    with_source_columns,
)
from quoteloom.llm.crf import NUM_FEATURES, Crf, fit_crf

THRESHOLD = 0.3
MAX_EXAMPLES_PER_LABEL = 5_000
MAX_SEQUENCES_PER_CLASS = 8_000
MAX_CUES = 50_000

_SEQUENCE_TOKENS = 16
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTH = 3
_CUE_TEMPLATES = 1 + len(_STEM_LENGTHS)
_TEMPLATES = _CUE_TEMPLATES + 1

# Minimum lift (frequency in toxic vs. clean documents) and log-likelihood ratio for a word or stem to be a cue.
_CUE_LIFT = 12.0
_CUE_EVIDENCE = 8.0
# Per-document cap on occurrences in each pass. A cue's count must exceed it, so one document is never enough.
_MAX_CUE_COUNT_BY_PASS = (1, 4)

# Prior calibration coefficients: intercept, toxic mass weight and length interaction weight.
_PRIOR_CURVE = np.array([-4.0, 5.0, 0.0])

# Maps each Basic Multilingual Plane code point to its lowercase form, or to 0 if it is not alphanumeric.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if char.isalnum() else 0
        for char in map(chr, range(0x10000))
    ],
    np.uint16,
)

_SEQUENCE_FIELDS = "features binary, tags binary, is_toxic boolean"


class Tokens:
    """Lowercased alphanumeric tokens for a block of texts. Offsets are in code points."""

    def __init__(self, texts: pa.Array):
        decoded = [
            text.decode(errors="replace") for text in PackedStrings.of(texts).to_list()
        ]
        chars = _CASE_FOLD_TABLE.take(
            np.frombuffer("".join(decoded).encode("utf-32-le"), "<i4"), mode="clip"
        )
        self.bounds = lengths_to_offsets(
            np.array([len(text) for text in decoded], np.int64)
        )
        self.starts, self.ends = find_true_runs(chars > 0, self.bounds)
        self.first = np.searchsorted(self.starts, self.bounds)
        feature_spans = [
            (self.starts, self.ends),
            *(
                (self.starts, np.minimum(self.starts + length, self.ends))
                for length in _STEM_LENGTHS
            ),
            (np.maximum(self.ends - _SUFFIX_LENGTH, self.starts), self.ends),
        ]
        hasher = RollingHash(chars)
        self.hashes = np.stack(
            [hasher.of(*span) + template for template, span in enumerate(feature_spans)]
        )

    @property
    def features(self) -> np.ndarray:
        return (self.hashes & (NUM_FEATURES - 1)).view(np.int64)

    @property
    def places(self) -> np.ndarray:
        """The zero-based index of each token within its text."""
        return np.arange(len(self.starts)) - self.first[segment_ids(self.first)]

    def sequences(self, tags: np.ndarray) -> dict:
        """Split the tagged tokens into short training sequences."""
        starts = np.flatnonzero(self.places % _SEQUENCE_TOKENS == 0)
        offsets = np.append(starts, len(tags))
        features = np.ascontiguousarray(self.features.T, "<i4").ravel().view(np.uint8)
        return {
            "features": PackedStrings(features, offsets * 4 * _TEMPLATES).to_arrow(),
            "tags": PackedStrings(tags.view(np.uint8), offsets).to_arrow(),
            "is_toxic": np.logical_or.reduceat(tags, starts),
        }


def tags_from_spans(annotated: DataFrame) -> DataFrame:
    """Build training sequences from annotated ``spans`` (``start`` and exclusive ``end``, in code points)."""

    def tag_block(block: pa.RecordBatch) -> dict:
        tokens = Tokens(block["text"])
        span_counts = block["spans"].value_lengths().fill_null(0)
        doc_starts = np.repeat(tokens.bounds[:-1], span_counts)
        doc_ends = np.repeat(tokens.bounds[1:], span_counts)
        starts, ends = (
            (doc_starts + offsets.to_numpy()).clip(doc_starts, doc_ends)
            for offsets in block["spans"].flatten().flatten()
        )
        covered_cumsum = lengths_to_offsets(
            coverage_mask(starts, ends, tokens.bounds[-1])
        )
        return tokens.sequences(
            covered_cumsum[tokens.ends] > covered_cumsum[tokens.starts]
        )

    spans = F.filter(
        source_column(annotated, "spans"), lambda span: span["start"] < span["end"]
    )
    spans = F.transform(
        spans,
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    docs = with_source_columns(annotated).select(
        F.col("text").cast("binary"), spans.alias("spans")
    )
    return map_blocks(docs, tag_block, _SEQUENCE_FIELDS)


def _count_cues(block: pa.RecordBatch, known: np.ndarray, max_uses: int) -> dict:
    """Count word and stem occurrences per label, skipping toxic documents that contain a ``known`` cue.

    Each document contributes at most ``max_uses``, one per distinct bigram, so repeated phrases count only once.
    """
    tokens = Tokens(block["text"])
    labels = block["label"].to_numpy()
    doc_idx = segment_ids(tokens.first)
    hashes = tokens.hashes[:_CUE_TEMPLATES]
    is_covered = (labels == 1) & (
        np.bincount(doc_idx, isin_sorted(hashes, known).any(axis=0), len(block)) > 0
    )
    bigram_hashes = mix64(
        hashes[0] + 3 * np.where(tokens.places > 0, np.roll(hashes[0], 1), 0)
    )
    token_idx = np.unique(bigram_hashes + doc_idx.astype(np.uint64), return_index=True)[
        1
    ]
    token_idx = token_idx[~is_covered[doc_idx[token_idx]]]
    cues, cue_idx = np.unique(hashes[:, token_idx].ravel(), return_inverse=True)
    cue_doc_keys, counts = np.unique(
        cue_idx * len(block) + np.tile(doc_idx[token_idx], _CUE_TEMPLATES),
        return_counts=True,
    )
    cue_idx, doc_idx = np.divmod(cue_doc_keys, len(block))
    totals = np.bincount(
        2 * cue_idx + labels[doc_idx], counts.clip(max=max_uses), 2 * len(cues)
    ).astype(np.int64)
    return {"cue": cues.view(np.int64), "toxic": totals[1::2], "clean": totals[::2]}


def _select_toxic_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Return the sorted hashes of the words and stems most strongly associated with toxic documents.

    The first pass uses document frequency, which is too sparse for languages with few toxic examples. The second
    pass therefore uses capped term frequency, skipping toxic documents already covered by a cue.
    """
    n_toxic, n_clean = examples.agg(
        *(F.count_if(F.col("label") == label) + 1 for label in (1, 0))
    ).first()
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    llr = toxic * F.log(toxic / n_toxic / pooled_rate) + F.coalesce(
        clean * F.log(clean / n_clean / pooled_rate), F.lit(0.0)
    )
    is_significant = (toxic / n_toxic >= _CUE_LIFT * clean / n_clean) & (
        llr >= _CUE_EVIDENCE
    )
    cues = np.empty(0, np.uint64)
    for max_uses in _MAX_CUE_COUNT_BY_PASS:
        count_fn = partial(_count_cues, known=cues, max_uses=max_uses)
        counts = map_blocks(examples, count_fn, "cue long, toxic long, clean long")
        counts = counts.groupBy("cue").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        top_cues = (
            counts.where(is_significant & (toxic > max_uses))
            .orderBy(llr.desc(), "cue")
            .limit(max_cues - len(cues))
        )
        cues = np.union1d(
            cues, top_cues.select("cue").toArrow()["cue"].to_numpy().view(np.uint64)
        )
    return cues


def tags_from_labels(examples: DataFrame, max_cues: int = MAX_CUES) -> DataFrame:
    """Build training sequences from binary ``text`` and its ``label``, tagged using the top ``max_cues`` cues."""
    cues = _select_toxic_cues(examples, max_cues)

    def tag_block(block: pa.RecordBatch) -> dict:
        tokens = Tokens(block["text"])
        in_toxic_text = block["label"].to_numpy()[segment_ids(tokens.first)] == 1
        return tokens.sequences(
            in_toxic_text
            & isin_sorted(tokens.hashes[:_CUE_TEMPLATES], cues).any(axis=0)
        )

    return map_blocks(examples, tag_block, _SEQUENCE_FIELDS)


def fit_tagger(
    sequences: DataFrame, sequences_per_class: int = MAX_SEQUENCES_PER_CLASS
) -> Crf:
    """Fit the CRF on at most ``sequences_per_class`` sequences of each class: with and without a toxic token."""
    sequences = materialize_to_parquet(sequences, "tagged-tokens")
    toxic, clean = (
        sequences.where(condition)
        .orderBy(F.xxhash64("features", "tags"))
        .limit(sequences_per_class)
        for condition in ("is_toxic", "NOT is_toxic")
    )
    sample = toxic.unionByName(clean).toArrow()
    features = PackedStrings.of(sample["features"])
    tags = PackedStrings.of(sample["tags"])
    is_first = np.isin(np.arange(len(tags.data)), tags.bounds)
    return fit_crf(
        np.ascontiguousarray(features.data.view("<i4").reshape(-1, _TEMPLATES).T),
        is_first,
        tags.data,
    )


def tag_documents(texts: DataFrame, tagger: Crf) -> DataFrame:
    """Replace the binary ``text`` column with ``n_tokens``, ``toxic_mass`` and the toxic ``spans``.

    ``toxic_mass`` is the sum of squared marginals, so many low-probability tokens contribute very little. A span is
    a run of tokens with marginals above 0.5, and its probability is the maximum of those marginals.
    """
    passthrough_df = texts.drop("text")
    passthrough_columns = passthrough_df.columns

    def tag_block(block: pa.RecordBatch) -> dict:
        tokens = Tokens(block["text"])
        marginals = tagger.marginals(tokens.features, tokens.places == 0)
        starts, ends = find_true_runs(marginals > 0.5, tokens.first)
        span_probs = np.maximum.reduceat(marginals, starts)
        return {
            **{name: block[name] for name in passthrough_columns},
            "n_tokens": np.diff(tokens.first),
            "toxic_mass": np.bincount(
                segment_ids(tokens.first), marginals**2, len(block)
            ).astype(float),
            "spans": build_span_lists(
                tokens.starts[starts],
                tokens.ends[ends - 1],
                tokens.bounds,
                probability=span_probs,
            ),
        }

    added_fields = "n_tokens long, toxic_mass double, spans array<struct<start: long, end: long, probability: double>>"
    return map_blocks(
        texts,
        tag_block,
        ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in passthrough_df.dtypes),
                added_fields,
            ]
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and a calibration ``curve`` that maps a document's toxic mass and length to log-odds."""

    tagger: Crf
    curve: tuple[float, float, float] = tuple(_PRIOR_CURVE.tolist())

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, an ``is_toxic`` flag and the toxic ``spans`` for each row.

        Spans are in code points with an exclusive end. A text without tokens has no spans and scores as clean.
        """
        intercept, mass_weight, length_weight = self.curve
        log_odds = intercept + F.log1p("toxic_mass") * (
            mass_weight + length_weight * _brevity(F.col("n_tokens"))
        )
        score = 1 / (1 + F.exp(-log_odds))
        tagged = tag_documents(
            select_text_bytes(docs).select("doc_id", "text"), self.tagger
        )
        return tagged.select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).alias("is_toxic"),
            "spans",
        )


def _brevity[Count: (Column, np.ndarray)](n_tokens: Count) -> Count:
    """Return a factor that decays from 1 towards 0 with length, since long texts are more prone to false positives."""
    return 200 / (200 + n_tokens)


def _fit_calibration_curve(tagged: pa.Table) -> tuple[float, float, float]:
    log_mass = np.log1p(tagged["toxic_mass"].to_numpy())
    labels = tagged["label"].to_numpy()
    features = np.column_stack(
        [
            np.ones(len(log_mass)),
            log_mass,
            log_mass * _brevity(tagged["n_tokens"].to_numpy()),
        ]
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        prior_delta = weights - _PRIOR_CURVE
        softplus = np.logaddexp(0, log_odds)
        loss = (softplus - labels * log_odds).sum() + prior_delta @ prior_delta / 2
        return loss, (np.exp(log_odds - softplus) - labels) @ features + prior_delta

    return tuple(minimise(loss_and_gradient, _PRIOR_CURVE, 1e-9).tolist())


def _add_minhash(block: pa.RecordBatch) -> dict:
    """Add a MinHash signature over token trigrams, shared by exact duplicates and most near-duplicates."""
    tokens = Tokens(block["text"])
    signature = np.full(len(block), 2**63 - 1)
    ends = np.arange(1, len(tokens.starts) + 1)
    trigram_hashes = mix64(
        RollingHash(tokens.hashes[0]).of(ends - np.minimum(tokens.places + 1, 3), ends)
    )
    np.minimum.at(signature, segment_ids(tokens.first), trigram_hashes.view(np.int64))
    return {"label": block["label"], "text": block["text"], "signature": signature}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    sequences_per_class: int = MAX_SEQUENCES_PER_CLASS,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train a model on at most ``examples_per_label`` documents per label, ignoring null labels.

    Examples are deduplicated; otherwise every rare word in a heavily duplicated toxic text would be selected as a
    cue. Without toxic examples the model flags nothing. ``sequences_per_class`` is passed to :func:`fit_tagger` and
    ``max_cues`` to :func:`tags_from_labels`.
    """
    labelled = select_text_bytes(docs).join(
        F.broadcast(sample_per_label(labels, label_column, examples_per_label)),
        "doc_id",
    )
    labelled = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    with_signatures = map_blocks(
        labelled, _add_minhash, "label long, text binary, signature long"
    )
    deduplicated = (
        with_signatures.groupBy("signature", "label")
        .agg(F.min("text").alias("text"))
        .drop("signature")
    )
    examples = materialize_to_parquet(
        deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        "examples",
    )
    tagger = fit_tagger(tags_from_labels(examples, max_cues), sequences_per_class)
    return ToxicityModel(
        tagger,
        _fit_calibration_curve(tag_documents(examples, tagger).drop("spans").toArrow()),
    )
