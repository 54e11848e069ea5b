"""Test suffix-array and fixed-block substring deduplication against a brute-force window count."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import queries
from quoteloom.llm.anchor_index import apply_with_hits
from quoteloom.llm.corpus import select_text_bytes
from quoteloom.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from quoteloom.llm.repeats import with_repeat_flags
from quoteloom.llm.substring_dedup import BlockAnchorFinder, remove_repeated_words
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    split,
)


def brute_force_remove_repeats(sequences, window):
    """Yield the removed spans and the remaining items for each sequence."""
    counts = Counter(
        items[pos : pos + window]
        for items in sequences
        for pos in range(len(items) - window + 1)
    )
    for items in sequences:
        removed = np.zeros(len(items), bool)
        for pos in range(len(items) - window + 1):
            if counts[items[pos : pos + window]] > 1:
                removed[pos : pos + window] = True
        bounds = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [{"start": start, "end": end} for start, end in bounds], list(
            itertools.compress(items, ~removed)
        )


def expected_bytes(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, (spans, remaining) in zip(
        rows, texts, brute_force_remove_repeats(texts, window)
    ):
        yield doc_id, len(text), spans, bytes(remaining), bytes(remaining).decode(
            errors="replace"
        )


def expected_words(rows, window):
    texts = [tuple(split(text)) for _, text in rows]
    for (doc_id, _), words, (spans, remaining) in zip(
        rows, texts, brute_force_remove_repeats(texts, window)
    ):
        yield doc_id, len(words), spans, " ".join(remaining)


def make_shared_passage_rows():
    """Embed passages below, at and above the window length at varying offsets in otherwise distinct texts."""
    passages = [
        make_prose(40, 25),
        make_prose(41, 34),
        make_prose(42, 35),
        make_prose(43, 70),
        "x" * 199,
    ]
    return [
        (
            100 + n,
            f"{make_prose(100 + n, n % 23)} <{n} {passages[n % 5]} {n}> {make_prose(300 + n, 30)}",
        )
        for n in range(100)
    ]


def check_suffix_array(data: bytes):
    text = np.frombuffer(data, np.uint8).astype(np.int16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda pos: data[pos:])
    predecessors, lcp = compute_permuted_lcp(text, suffix_array)
    assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
    prefixes = (
        os.path.commonprefix([data[pos:], data[prev_pos:]])
        for pos, prev_pos in enumerate(predecessors)
    )
    assert lcp.tolist() == list(map(len, prefixes))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"b", b"ab", b"cab", b"\x00\xff"]),
            st.integers(1, 30),
        ),
        min_size=1,
    )
)
def test_suffix_array_on_periodic_text(parts):
    check_suffix_array(b"".join(unit * repeats for unit, repeats in parts))


def test_suffix_array_on_prose_with_repeats():
    check_suffix_array(
        " ".join(make_prose(seed % 70, 40) for seed in range(100)).encode()[::-1][
            :20_000
        ]
    )


@pytest.mark.parametrize("window", [200, 7])
def test_byte_dedup_handles_edge_cases_and_skewed_anchors(tight, window):
    rows = (
        make_edge_case_documents() if window == 200 else make_edge_case_documents()[:-1]
    ) + make_shared_passage_rows()
    assert_rows(
        remove_repeated_bytes(make_documents_df(tight, rows), window),
        expected_bytes(rows, window),
    )


@pytest.mark.parametrize("window", [35, 4])
def test_word_dedup_handles_edge_cases_and_skewed_anchors(tight, window):
    rows = make_edge_case_documents() + make_shared_passage_rows()
    assert_rows(
        remove_repeated_words(make_documents_df(tight, rows), window),
        expected_words(rows, window),
    )


def test_duplicate_rows_are_capped_at_two_per_group(tight):
    texts = select_text_bytes(
        make_documents_df(tight, [(None, make_prose(1, 80))] * 500)
    )
    finder = BlockAnchorFinder(35)
    sizes = apply_with_hits(
        texts,
        finder.anchors,
        6,
        lambda group, _: pa.table({"rows": [len(group)]}),
        "rows long",
    )
    assert collect_rows(sizes) == [(2,)]


def test_heavily_duplicated_text_is_removed_from_every_copy(tight):
    rows = (
        [(None, make_prose(1, 80))] * 200
        + [(None, None)] * 200
        + [(1, f"{make_prose(1, 50)} {make_prose(2, 50)}")]
    )
    assert_rows(
        remove_repeated_words(make_documents_df(tight, rows)), expected_words(rows, 35)
    )


def test_duplicate_rows_share_one_verdict_list(spark):
    flagged_df = with_repeat_flags(
        make_documents_df(spark, [(7, make_prose(1, 80))] * 50), BlockAnchorFinder(35)
    )
    assert [
        len(verdicts) for (verdicts,) in collect_rows(flagged_df.select("verdicts"))
    ] == [1] * 50


def test_matches_do_not_cross_document_boundaries(spark):
    words = split(make_prose(50, 60))
    rows = [
        (1, " ".join(words[:25]) + " "),
        (2, " ".join(words[25:50])),
        (3, " ".join(words)),
    ]
    for deduplicate in (remove_repeated_bytes, remove_repeated_words):
        assert (
            collect_rows(deduplicate(make_documents_df(spark, rows, 1)).select("spans"))
            == [([],)] * 3
        )


def test_suffix_array_dedup_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining, _ in expected_bytes(sample_rows, 200)
    ]
    assert_rows(queries.suffix_array_dedup(spark, sample_dir), expected)


def test_substring_dedup_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_rows(
            queries.substring_dedup(spark, sample_dir),
            connection.sql(queries.SUBSTRING_DEDUP_SQL).fetchall(),
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    assert_rows(
        remove_repeated_bytes(make_documents_df(spark, rows)), expected_bytes(rows, 200)
    )
    assert_rows(
        remove_repeated_words(make_documents_df(spark, rows)), expected_words(rows, 35)
    )
