from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteloom.llm import packing, queries
from quoteloom.llm.word_encoder import get_tokenizer_path
from tests.compare import assert_rows, collect_rows, to_pandas
from tests.llm.texts import make_documents_df, make_edge_case_documents


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for piece_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def count_sequences(placements_df, capacity=2048) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    placements = to_pandas(placements_df).sort_values(
        ["sequence_id", "offset", "length"]
    )
    end_offsets = placements.groupby("sequence_id")["length"].cumsum()
    assert (end_offsets - placements["length"] == placements["offset"]).all() and (
        end_offsets <= capacity
    ).all()
    return placements["sequence_id"].nunique()


def min_bin_count(lengths, capacity, loads=()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(2, 24).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=8)
        )
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case
    bound = packing.lower_bound(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    assert sum(lengths) / capacity <= bound <= min_bin_count(lengths, capacity)


def test_lower_bound_is_tighter_than_total_length_bound():
    assert packing.lower_bound(np.bincount([34] * 30, minlength=101)) == 15
    assert packing.lower_bound(np.bincount([60] * 10 + [45] * 4, minlength=101)) == 12


def test_best_fit_assigns_piece_to_fullest_feasible_bin():
    assert packing.best_fit_decreasing(np.array([1, 9, 12, 10, 8]), 20).tolist() == [
        1,
        1,
        0,
        1,
        0,
    ]


def test_exchanges_reduce_sequence_count_and_skip_optimal_partitions(spark):
    lengths = np.random.default_rng(0).integers(1, 90, 3000)
    pieces_df = spark.createDataFrame(
        pa.table({"length": lengths, "item": lengths, "offset": lengths})
    )
    baseline, exchanged = (
        packing.pack_sequences(
            pieces_df, 100, partition_pieces=60, exchanges=n_exchanges
        )
        for n_exchanges in (0, 3)
    )
    assert count_sequences(exchanged.placements, 100) < count_sequences(
        baseline.placements, 100
    )
    assert_rows(
        exchanged.placements.select("length", "item"),
        zip(lengths.tolist(), lengths.tolist()),
    )
    certificates = to_pandas(exchanged.certificates)
    optimality_gaps = certificates["sequences"] - certificates["lower_bound"]
    assert optimality_gaps.min() == 0 < optimality_gaps.max()
    assert certificates.groupby("exchange").size().is_monotonic_decreasing


def test_splits_and_packs_edge_case_documents(spark):
    placements_df = queries.pack_documents(
        make_documents_df(spark, make_edge_case_documents())
    )
    assert_rows(
        placements_df.drop("sequence_id", "offset"),
        expected_pieces(make_edge_case_documents()),
    )
    assert count_sequences(placements_df)


def test_query_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample_dir, sample_rows
):
    placements_df = queries.best_fit_packing(spark, sample_dir)
    pieces = list(expected_pieces(sample_rows))
    assert_rows(placements_df.drop("sequence_id", "offset"), pieces)
    assert count_sequences(placements_df) <= 1.01 * packing.lower_bound(
        np.bincount([piece[3] for piece in pieces])
    )


def test_sequences_concatenate_token_ids_in_offset_order(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a a a"), (3, None)])
    pieces_df = packing.tokenize_into_pieces(
        docs_df, get_tokenizer_path(queries.BYTE_TOKENIZER), capacity=8
    )
    [(_, ids, doc_ids, offsets)] = collect_rows(
        packing.sequences(packing.pack_sequences(pieces_df, 8).placements)
    )
    assert (np.frombuffer(ids, "<u4").tolist(), doc_ids, offsets) == (
        [64, 257, 257, 0, 64, 0, 0],
        [2, 1, 3],
        [0, 4, 6],
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 0 to 10 tokens"):
        packing.pack_sequences(spark.range(12).toDF("length"), 10)


def test_handles_empty_input(spark):
    assert collect_rows(queries.pack_documents(make_documents_df(spark, []))) == []
