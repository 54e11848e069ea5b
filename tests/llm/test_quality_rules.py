from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quoteloom.llm import queries
from quoteloom.llm.decision_list import Condition, DecisionList, learn_decision_list
from quoteloom.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from tests.compare import assert_rows, collect_rows, to_pandas
from tests.llm.texts import (
    make_documents_df,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_documents,
    make_prose,
    split,
)


def brute_force_quality_metrics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark, sample_rows):
    rng = random.Random(0)
    repeated_phrase = " ".join(f"w{n}" for n in range(15))
    rows = (
        make_edge_case_documents()
        + sample_rows
        + [
            (-1, f"{repeated_phrase} {make_prose(1, n_filler_words)} {repeated_phrase}")
            for n_filler_words in (69, 70)
        ]
    )
    rows += [
        (-2, "".join(rng.choices(["a ", "a ", "<b>\n", "\n", "\u2028 ", "\r\n"], k=n)))
        for n in range(150)
    ]
    statistics_df = compute_text_statistics(make_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_rows(statistics_df, [brute_force_quality_metrics(*row) for row in rows])


def test_sequential_covering_learns_conjunction_and_threshold_from_noisy_labels():
    rng = np.random.default_rng(0)
    statistics = dict(zip("abcd", rng.random((4, 6000))))
    is_low_quality = ((statistics["a"] > 0.7) & (statistics["b"] <= 0.4)) | (
        statistics["c"] > 0.9
    )
    rules = learn_decision_list(
        statistics, is_low_quality ^ (rng.random(6000) < 0.02)
    ).rules
    rejected = np.any(
        [
            np.all(
                [
                    condition.holds(statistics[condition.statistic])
                    for condition in rule
                ],
                0,
            )
            for rule in rules
        ],
        0,
    )
    assert (rejected == is_low_quality).mean() > 0.99 and sum(map(len, rules)) <= 12


def test_reports_first_matching_rule(spark):
    high_threshold, low_threshold = (
        Condition("symbols_per_word", True, threshold) for threshold in (2.0, 0.1)
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, make_low_quality_text(2)),
            (2, make_low_quality_text(0)),
            (3, make_prose(1, 50)),
            (4, "short"),
        ],
    )
    result_df = apply_quality_rules(
        docs_df, DecisionList(((high_threshold,), (low_threshold,)))
    ).select("doc_id", "rejected_by", "kept")
    assert_rows(
        result_df,
        [
            (1, "symbols_per_word > 2", False),
            (2, "symbols_per_word > 0.1", False),
            (3, None, True),
            (4, None, False),
        ],
    )


def test_learned_rules_generalise_to_held_out_documents(spark, sample_dir):
    docs_df = queries.read_documents(spark, sample_dir)
    labels_df = queries.read_labels(spark, sample_dir)
    rules = learn_quality_rules(docs_df, labels_df.where(F.col("doc_id") % 3 > 0))
    result_df = apply_quality_rules(docs_df, rules).where(
        "doc_id % 3 = 0 AND NOT base_failed"
    )
    held_out = to_pandas(result_df.join(labels_df, "doc_id"))
    keep_rate = held_out.groupby("quality")["kept"].mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_applies_only_base_rules_without_usable_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    labels_df = make_labels_df(
        spark, "quality", [(5, None), (None, 0), (8, 1), (8, 1), (1, 0)]
    )
    assert learn_quality_rules(docs_df, labels_df).rules == ()
    assert (
        apply_quality_rules(docs_df, DecisionList()).where("kept = base_failed").count()
        == 0
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_rows(
            apply_quality_rules(
                docs_df,
                learn_quality_rules(docs_df, make_labels_df(spark, "quality", [])),
            )
        )
        == []
    )
