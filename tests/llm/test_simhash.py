from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quoteloom.llm import queries, simhash
from quoteloom.llm.components import find_connected_components
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    make_documents_df,
    collect_ids_and_texts,
    make_edge_case_documents,
    make_prose,
    split,
)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split(text)]
    shingles = (
        [b" ".join(words[pos : pos + 4]) for pos in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(rows, max_distance=4):
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    min_ids = np.array([2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows])
    while (
        (next_min_ids := np.where(adjacency, min_ids, 2**63 - 1).min(axis=1)) != min_ids
    ).any():
        min_ids = next_min_ids
    components = [None if value == 2**63 - 1 else value for value in min_ids.tolist()]
    return list(
        zip((row[0] for row in rows), fingerprints.view(np.int64).tolist(), components)
    )


def make_near_duplicates(count: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    base_words = split(make_prose(20, 300))
    variants = (
        [word if rng.random() > 0.008 else f"x{n}" for word in base_words]
        for n in range(count)
    )
    return [(1000 + n, " ".join(words)) for n, words in enumerate(variants)]


@pytest.mark.parametrize("max_distance", [0, 4])
def test_clusters_match_brute_force_with_oversized_buckets(tight, max_distance):
    rows = make_edge_case_documents() + [
        ({1: None, 2: 8}.get(doc_id % 10, doc_id), text)
        for doc_id, text in make_near_duplicates(120)
    ]
    expected = brute_force_clusters(rows, max_distance)
    assert 15 < len({component for *_, component in expected}) < len(rows)
    assert_rows(
        simhash.find_near_duplicates(
            make_documents_df(tight, rows), max_distance=max_distance
        ),
        expected,
    )


def test_simhash_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in brute_force_clusters(sample_rows)
    ]
    assert_rows(queries.simhash_near_dedup(spark, sample_dir), expected)


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 400, dtype=np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (4, 400), dtype=np.uint64)
    )
    pair_batches = simhash.find_candidate_pairs(
        np.append(fingerprints, fingerprints ^ flip_masks), np.zeros(800, int), 4
    )
    candidates = {
        tuple(sorted(pair))
        for a, b in pair_batches
        for pair in zip(a.tolist(), b.tolist())
    }
    assert {(n, n + 400) for n in range(400)} <= candidates and len(candidates) < 420


def test_dedup_keeps_one_row_per_component(spark):
    rows = [
        *make_edge_case_documents(),
        (None, make_prose(30, 50)),
        (8, make_prose(31, 50)),
    ]
    deduplicated = collect_ids_and_texts(
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
    )
    duplicates = {(2, ""), rows[2], rows[5], rows[6], rows[11], (None, None)}
    assert_rows(deduplicated, set(rows) - duplicates)


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = pa.table(
        {"a": [*chain[:-1], *[999] * 200], "b": [*chain[1:], *range(500, 700)]}
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in (*range(501, 700), 999)
    ]
    assert_rows(find_connected_components(spark.createDataFrame(edges)), expected)


def test_handles_empty_table(spark):
    assert (
        collect_rows(simhash.find_near_duplicates(make_documents_df(spark, []))) == []
    )
    assert (
        collect_ids_and_texts(
            simhash.drop_near_duplicates(make_documents_df(spark, []))
        )
        == []
    )
