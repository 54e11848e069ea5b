"""Quality filtering with interpretable rules on text statistics, using only built-in DataFrame functions.

Two fixed rules reject very short or repetitive texts. Additional rules are learned from labelled documents as a
decision list and applied as one conditional expression. All statistics are computed per row, so evaluating a
corpus takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    sample_per_label,
    select_texts,
    split_words,
)
from quoteloom.llm.decision_list import DecisionList, learn_decision_list
from quoteloom.runtime import evaluate_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
EXAMPLES_PER_LABEL = 5_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to the learned rules, as (numerator, denominator) pairs of counts.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _map_sliding_windows(
    array_column: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window and its start index. Return null if the array is shorter than a window."""
    starts = F.sequence(F.lit(1), F.size(array_column) - REPEAT_WINDOW + 1)
    mapped = F.transform(
        starts, lambda start: func(F.slice(array_column, start, REPEAT_WINDOW), start)
    )
    return F.when(F.size(array_column) >= REPEAT_WINDOW, mapped)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. A hash prefilter skips most rows; windows of the rest are sorted and compared as text."""

    def to_window_struct(window: Column, start: Column) -> Column:
        return F.struct(F.array_join(window, " ").alias("text"), start.alias("start"))

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            *(F.get("windows", index + offset)["text"] for offset in (-1, 1))
        )

    def count_newly_covered_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get("starts", index - 1), F.lit(REPEAT_WINDOW))

    keep_columns = df.columns
    window_hashes = _map_sliding_windows(
        "word_hashes", lambda window, _: F.xxhash64(window)
    )
    may_repeat = (
        F.size(F.array_distinct(window_hashes)) <= F.size("words") - REPEAT_WINDOW
    )
    df = evaluate_once(
        df,
        keep_columns,
        windows=F.when(
            may_repeat, F.sort_array(_map_sliding_windows("words", to_window_struct))
        ),
    )
    df = evaluate_once(
        df,
        keep_columns,
        starts=F.sort_array(F.filter("windows", is_duplicate)["start"]),
    )
    n_repeat_words = F.aggregate(
        F.transform("starts", count_newly_covered_words),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return df.select(
        *keep_columns, F.coalesce(n_repeat_words, F.lit(0)).alias("n_repeat_words")
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``COUNT_COLUMNS``, ``RATIO_COLUMNS`` and ``base_failed``."""
    keep_columns = df.drop("text").columns
    df = evaluate_once(
        df,
        keep_columns,
        words=split_words(F.col("text")),
        lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ),
        marks=F.regexp_replace("text", r"[a-z\x20]+", ""),
    )
    df = evaluate_once(
        df, df.columns, word_hashes=F.transform("words", lambda word: F.xxhash64(word))
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_punctuation": count_chars(r"\p{Punct}"),
        "n_distinct_words": F.size(F.array_distinct("word_hashes")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    df = evaluate_once(
        _with_repeat_words(df),
        keep_columns,
        **{name: count.cast("long") for name, count in counts.items()},
    )
    ratios = [
        (F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))).alias(name)
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    ]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return df.select(
        *keep_columns, *COUNT_COLUMNS, *ratios, base_failed.alias("base_failed")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``RATIO_COLUMNS`` and ``base_failed`` (fails a fixed rule).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated 8-gram. A null or empty text gets 0 for every statistic and fails the fixed rules.
    """
    return _with_statistics(select_texts(docs).select("doc_id", "text"))


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from statistics of at most ``examples_per_label`` ids per label.

    Examples that fail a fixed rule or have a null label are excluded.
    """
    sampled_labels = F.broadcast(
        sample_per_label(labels, label_column, examples_per_label)
    )
    examples = _with_statistics(
        select_texts(docs).select("doc_id", "text").join(sampled_labels, "doc_id")
    ).where("NOT base_failed")
    deduplicated = examples.groupBy("doc_id").agg(
        F.min(F.array("label", *RATIO_COLUMNS))
    )
    training_data = np.array(
        [values for _, values in sorted(deduplicated.collect())]
    ).reshape(-1, 1 + len(RATIO_COLUMNS))
    return learn_decision_list(
        dict(zip(RATIO_COLUMNS, training_data[:, 1:].T)), training_data[:, 0] == 0
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return :func:`compute_text_statistics` plus ``rejected_by`` (the first matching learned rule) and ``kept``."""
    evaluated = compute_text_statistics(docs).withColumn(
        "rejected_by", rules.first_match()
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
