"""Tests for toxicity scoring and span tagging. The insults in this file are invented words."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest

from quoteloom.llm import queries, toxicity
from quoteloom.llm.crf import Crf, fit_crf
from tests.compare import collect_rows, to_pandas
from tests.llm.texts import (
    make_documents_df,
    make_labels_df,
    make_edge_case_documents,
    make_prose,
)

INSULTS = ["zorglub", "zorgling", "vexwit"]


def make_toxic_text(seed: int) -> str:
    return f"{make_prose(seed, 30)} {INSULTS[seed % 3]} {make_prose(-seed, 30)} {INSULTS[seed // 3 % 3].upper()}!"


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=5), rng.normal(size=(3, 2)))
    lengths = [1, 7, 4, 1]
    features = rng.integers(0, 5, (2, sum(lengths)))
    expected = []
    for scores in np.split(model.scores(features), np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [
                tags @ scores + model.transitions[[2, *tags[:-1]], tags].sum()
                for tags in tag_sequences
            ]
        )
        expected.extend(weights @ tag_sequences / weights.sum())
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert model.marginals(features, is_first) == pytest.approx(expected)


def test_crf_transitions_extend_span_over_uninformative_tokens():
    # Feature 1 starts a span, 0 is outside any span, and 2 inherits the previous token's tag.
    features = np.random.default_rng(0).integers(0, 3, 3000)
    features[0] = 0
    tags = np.array(
        list(
            itertools.accumulate(
                features, lambda tag, feature: tag if feature == 2 else feature
            )
        )
    )
    model = fit_crf(features[None], np.arange(3000) == 0, tags)
    marginals = model.marginals(np.array([[0, 2, 0, 1, 2, 1]]), np.arange(6) == 0)
    assert (marginals > 0.5).tolist() == [False, False, False, True, True, True]


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = f"{make_toxic_text(7)} bystander"
    rows = [
        (n, make_toxic_text(n) if n % 4 == 0 else make_prose(n, 60)) for n in range(400)
    ]
    rows += [(400 + n, duplicate_text) for n in range(30)]
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(430)] + [
        (None, 1),
        (1, None),
    ]
    return toxicity.fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, "toxic", labels)
    )


def test_spans_locate_insults_by_code_point_offset(spark, model):
    text = (
        f"😀 İé {make_prose(1, 60_000)} Zorglub, bystander {make_prose(2, 9)} zorgloid"
    )
    [(_, score, is_toxic, spans)] = collect_rows(
        model.score(make_documents_df(spark, [(1, text)]))
    )
    assert is_toxic and score > 0.5
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Zorglub",
        "zorgloid",
    ]


def test_edge_case_documents_score_as_non_toxic(spark, model):
    scored = to_pandas(
        model.score(make_documents_df(spark, make_edge_case_documents()))
    )
    assert (
        len(scored) == len(make_edge_case_documents())
        and scored["score"].between(0, 0.1).all()
    )


def test_learning_repeated_stem_requires_two_documents(spark):
    def make_text_with_stem(seed: int, stem: str) -> str:
        return " ".join(
            f"{make_prose(seed + n, 6)} {stem}{suffix}"
            for n, suffix in enumerate(["a", "en", "ix", "ot", "u"])
        )

    rows = [
        (n, make_toxic_text(n) if n % 8 == 0 else make_prose(n, 60)) for n in range(400)
    ]
    rows += [
        (400, make_text_with_stem(1000, "quorx")),
        (401, make_text_with_stem(2000, "quorx")),
        (402, make_text_with_stem(3000, "jelv")),
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n, _ in rows]
    fitted_model = toxicity.fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, "toxic", labels)
    )
    scored = fitted_model.score(
        make_documents_df(
            spark,
            [
                (1, make_text_with_stem(4000, "quorx")),
                (2, make_text_with_stem(5000, "jelv")),
            ],
        )
    )
    assert sorted(collect_rows(scored.select("doc_id", "is_toxic"))) == [
        (1, True),
        (2, False),
    ]


def test_tagger_learns_from_annotated_spans(spark):
    rows = [
        (
            n,
            f"{'vexwit' if n % 2 else 'friend'} {make_prose(n, 20)}",
            [(0, 6)] if n % 2 else None,
        )
        for n in range(80)
    ]
    annotated = spark.createDataFrame(
        rows, "doc_id long, text string, spans array<struct<start: long, end: long>>"
    )
    tagger = toxicity.fit_tagger(toxicity.tags_from_spans(annotated))
    scored = toxicity.ToxicityModel(tagger).score(
        make_documents_df(spark, [(1, "vexwit bado"), (2, "friend bado")])
    )
    assert sorted(collect_rows(scored.select("doc_id", "spans.end"))) == [
        (1, [6]),
        (2, []),
    ]


def test_toxicity_query_is_accurate_on_holdout_set(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    scored = to_pandas(
        queries.toxicity_scores(spark, data_dir).join(
            queries.read_labels(spark, data_dir), "doc_id"
        )
    )
    assert scored["held_out"].tolist() == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in scored["doc_id"]
    ]
    positive_rates = scored[scored["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_model_without_toxic_examples_predicts_non_toxic(spark, rows):
    docs = make_documents_df(spark, rows)
    scored = toxicity.fit_toxicity(
        docs, make_labels_df(spark, "toxic", [(1, 0), (8, 0)])
    ).score(docs)
    assert collect_rows(scored.select("is_toxic")) == [(False,)] * len(rows)
