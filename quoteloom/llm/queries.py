"""Predefined queries that run each operator with production settings on a directory of ``documents`` and ``labels``.

They return digests instead of texts and token ids, which keeps the results small and easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import bpe, packing
from quoteloom.llm.exact_dedup import find_exact_duplicates
from quoteloom.llm.importance import select_by_importance
from quoteloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from quoteloom.llm.secret_scan import BASE_RULES, find_secrets
from quoteloom.llm.simhash import find_near_duplicates
from quoteloom.llm.substring_dedup import remove_repeated_words
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from quoteloom.llm.toxicity import fit_toxicity
from quoteloom.llm.word_encoder import get_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. The 25% ``held_out`` split is excluded from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    scored = fit_toxicity(docs, read_labels(spark, data_dir).where(~is_holdout)).score(
        docs
    )
    predicted = F.col("is_toxic").cast("int")
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest for the three base kinds, and spans for all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, after normalizing whitespace."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate component (Hamming distance <= 4)."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM numbered WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and summarize the result per document."""
    return remove_repeated_words(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document with the word-level BPE vocabulary."""
    return bpe.round_trip(
        read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level tokens. Return each piece's placement and token id checksum."""
    pieces = packing.tokenize_into_pieces(docs, get_tokenizer_path(BYTE_TOKENIZER))
    pieces = pieces.select(
        "doc_id",
        F.col("piece").cast("int"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    )
    return packing.pack_sequences(pieces).placements


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir))
    )
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the high-quality examples, and whether it is sampled."""
    selection = select_by_importance(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return selection.select("doc_id", "log_weight", "sampling_key", "kept")
