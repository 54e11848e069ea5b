"""Synthetic documents and text helpers for tests."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns, or that Spark treats as ambiguous or as a nested field.
COLLIDING_COLUMNS = [
    "digest",
    "kept",
    "salt",
    "rank",
    "key_id",
    "source_0",
    "findings",
    "label",
    "TEXT",
    "a.b",
    "rank",
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words with no long repeated passages."""
    rng = random.Random(seed)
    syllables = ["ba", "do", "fé", "gi", "hu", "ka", "lo", "mi", "nü", "pa", "ro", "ti"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." if i % 9 == 8 else word for i, word in enumerate(words))


def make_edge_case_documents() -> Rows:
    """Return rows covering nulls, blanks, ties, duplicate rows and IDs, unusual characters, repetition and long text."""
    duplicate_text = make_prose(1, 80)
    passage = make_prose(2, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, duplicate_text.replace(" ", " \n", 3)),
        (8, make_prose(3, 70)),
        (8, make_prose(3, 70)),
        (8, make_prose(4, 70)),
        (None, make_prose(5, 70)),
        (None, duplicate_text),
        (None, None),
        (-9, f"{make_prose(6, 30)} {passage} {make_prose(7, 30)}"),
        (2**62, f"{passage} {make_prose(8, 50)}"),
        (
            11,
            "İstanbul ẞ ΣΑΣ e\u0301 \u00a0 x\u2003 y\u0085 z 中文 😀 \x00 it's <|endoftext|>  <|startoftext|> \ufeff",
        ),
        (12, "ha " * 300 + "z" * 700),
        (13, f"{make_prose(9, 60_000)}\n{passage}"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with ``COLLIDING_COLUMNS`` appended as null columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    table = pa.table({"doc_id": ids, "text": texts})
    extra_columns = [
        F.lit(None).cast("string").alias(name) for name in COLLIDING_COLUMNS
    ]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def collect_ids_and_texts(docs: DataFrame) -> Rows:
    """Collect ``(doc_id, text)`` pairs, asserting that the columns from :func:`make_documents_df` are preserved."""
    assert docs.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    return [tuple(row[:2]) for row in docs.collect()]


def make_labels_df(
    spark: SparkSession, column: str, values: list[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(values, f"doc_id long, {column} int")


def make_low_quality_text(seed: int) -> str:
    """Generate a navigation menu, all-caps text, symbol spam or repeated words, depending on ``seed``."""
    words = split(make_prose(seed, 100))
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[:4] for _ in range(25)),
    ][seed % 4]
