"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.llm import queries, secret_scan
from quoteloom.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from quoteloom.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
    collect_trigrams,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    sha256,
)

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "ſecret",
        "secret",
        "AKIA",
        "Bearer ",
        "ghp_",
        "db://me:",
    ),
    *"=:\"' \n@😀İ\ufeff",
    *(
        " = ",
        "short",
        "long-enough",
        HEX,
        HEX[1:],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:15],
    ),
]


def brute_force_scan(text: str | None, rules=RULES) -> list[dict]:
    findings = [
        dict(
            start=match.start(),
            rule=n,
            end=match.end(),
            secret_start=match.start(rule.group),
            kind=rule.kind,
        )
        for n, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(findings, key=lambda finding: (finding["start"], finding["rule"]))


def make_edge_case_rows():
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=30))) for n in range(400)
    ]
    rows += [
        (1000 + n, "é" * 120 + "x" * n + " secret=made-up-value") for n in range(20)
    ]
    return [
        *rows,
        (2000, f"{HEX} 😀 " * 5000),
        (2001, "x" * 65_534 + FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
    ]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_follows_regex_structure():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query(r"(?i)(abc|xy[yz])\d+") == AnyOf(
        frozenset({"abc", "xyy", "xyz"})
    )
    for pattern in (
        "[0-9a-f]{32,}",
        "abc|x",
        "(abc)*",
        r"\p{L}abc",
        "[a-z&&[^b]]abc",
        "(?iu)secret",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "bC", "abc", "[ab]", "[a-d]", ".", "[^a]", r"\d", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda choices: f"({'|'.join(choices)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdC1é")),
    )


def test_findings_match_full_scan(tight):
    rows = make_edge_case_rows()
    assert_rows(
        find_secrets(make_documents_df(tight, rows)),
        [(doc_id, brute_force_scan(text)) for doc_id, text in rows],
    )


def test_detects_each_secret_kind_at_minimum_length(spark):
    cases = {
        "😀 Api_Key': 'made-up8 passwd=made-up": [("assign", 2, 21)],
        f"{FAKE_ACCESS_KEY[:15]} {FAKE_ACCESS_KEY[:16]}": [("access", 16, 32)],
        f"{HEX[1:]} {HEX.upper()} {HEX}": [("hex", 65, 97)],
        "-----BEGIN EC PRIVATE KEY-----\nMADEUP==\n-----END EC PRIVATE KEY-----.": [
            ("private_key", 0, 68)
        ],
        "eyJmadeup00.eyJmadeup00.madeup00": [("web_token", 0, 32)],
        "Bearer madeup00madeup00made": [("bearer", 0, 27)],
        "db://me:madeup@host https://host:80/a@b": [("url_password", 2, 14)],
        "ghp_madeup00madeup00made": [("prefixed_token", 0, 24)],
    }
    findings = dict(
        collect_rows(find_secrets(make_documents_df(spark, list(enumerate(cases)))))
    )
    assert [
        [(f["kind"], f["start"], f["end"]) for f in findings[n]]
        for n in range(len(cases))
    ] == list(cases.values())


def test_rejected_match_still_consumes_its_text(spark):
    docs = make_documents_df(
        spark, [(1, "token=token:made-up-value"), (2, "token:made-up-value")]
    )
    assert_rows(
        find_secrets(docs).select("doc_id", "findings.end"), [(1, []), (2, [19])]
    )


def test_index_candidates_contain_all_required_trigrams(spark):
    docs = make_documents_df(
        spark, [(1, "taki"), (2, "kia taki"), (3, "AKIA"), (4, "nothing")]
    )
    query = build_trigram_query("AKIA")
    assert (
        secret_scan.find_candidates(
            secret_scan.build_trigram_index(docs, collect_trigrams(query)), {0: query}
        ).count()
        == 2
    )


def test_stored_full_trigram_index_supports_new_rules(spark, tmp_path):
    rows = make_edge_case_rows()[:60]
    rules = [Rule("word", "(?i)long-enough|short")]
    secret_scan.build_trigram_index(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "index")
    )
    findings_df = find_secrets(
        make_documents_df(spark, rows),
        rules,
        spark.read.parquet(str(tmp_path / "index")),
    )
    assert_rows(
        findings_df, [(doc_id, brute_force_scan(text, rules)) for doc_id, text in rows]
    )


def test_rules_without_trigrams_need_no_index(spark):
    findings_df = find_secrets(
        make_documents_df(spark, [(1, "pin 1234")]), [Rule("pin", r"\d{4}")]
    )
    assert collect_rows(findings_df.select("findings.start")) == [([4],)]


def test_redaction_replaces_only_secrets(spark):
    def brute_force_redact(text):
        secret_offsets = {
            pos
            for finding in brute_force_scan(text)
            for pos in range(finding["secret_start"], finding["end"])
        }
        markers = (
            "" if pos - 1 in secret_offsets else "[REDACTED]"
            for pos in range(len(text or ""))
        )
        return text and "".join(
            marker if pos in secret_offsets else text[pos]
            for pos, marker in enumerate(markers)
        )

    rows = make_edge_case_rows()
    redacted_rows = collect_ids_and_texts(
        redact_secrets(make_documents_df(spark, rows))
    )
    assert_rows(
        redacted_rows, [(doc_id, brute_force_redact(text)) for doc_id, text in rows]
    )


def test_redaction_updates_length_of_changed_rows(spark):
    docs = make_documents_df(spark, [(1, f'token = "{HEX}"'), (2, "clean")]).select(
        "*", F.lit(-1).alias("n_chars")
    )
    redacted_rows = [
        (row[1], row[-1])
        for row in redact_secrets(docs, length_column="n_chars").collect()
    ]
    assert_rows(redacted_rows, [('token = "[REDACTED]"', 20), ("clean", -1)])


def test_secret_findings_query_matches_full_scan(spark, sample_dir, sample_rows):
    def make_expected_row(doc_id, text):
        findings = brute_force_scan(text)
        rule_spans = [
            (f["rule"], f"{f['kind']}:{f['start']}:{f['end']}") for f in findings
        ]
        counts = [sum(rule == n for rule, _ in rule_spans) for n in range(3)]
        base_spans = ",".join(span for rule, span in rule_spans if rule < 3)
        return (
            doc_id,
            *counts,
            sha256(base_spans),
            ",".join(span for _, span in rule_spans),
        )

    assert_rows(
        queries.secret_findings(spark, sample_dir),
        [make_expected_row(*row) for row in sample_rows],
    )


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_handles_empty_table(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
