from __future__ import annotations

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quoteloom.llm import bpe, cluster, queries
from quoteloom.llm.blocks import PackedStrings
from quoteloom.llm.word_encoder import WordEncoder, get_tokenizer_path
from tests.compare import assert_rows, final_plan, collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    sha256,
)

TEXT_FRAGMENTS = [
    *"  \n\ta'\u0301\u00a0中😀Σ",
    "  ",
    "Bé",
    "'s",
    "12",
    "!?",
    "<|endoftext|>",
]


def expected_tokenization(name, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_chunk_boundary_repair_matches_full_text_encoding(tight, name):
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=400))) for n in range(300)
    ]
    rows += [
        (500, make_prose(1, 400).replace(" ", "")),
        (501, make_prose(1, 400).replace(" ", "\u00a0 ")),
    ]
    result_df = bpe.round_trip(
        make_documents_df(tight, rows), get_tokenizer_path(name), chunk_bytes=48
    )
    assert_rows(
        result_df.select("doc_id", "ids", "text"), expected_tokenization(name, rows)
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_word_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *map(chr, range(0x600)),
        *map(chr, range(0x2000, 0x2070)),
        *TEXT_FRAGMENTS * 40,
        *"etaoinshrAB.-" * 60,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    texts += [
        fragment * repeats
        for fragment in ("a", "in", " the", "é")
        for repeats in range(40)
    ]
    encoded = WordEncoder(get_tokenizer_path(name)).encode(
        PackedStrings.of(pa.array(texts))
    )
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_list()]
    assert actual == [
        ids for _, ids, _ in expected_tokenization(name, enumerate(texts))
    ]


def test_shared_passage_chunks_are_reused_at_any_offset(spark):
    passage = make_prose(1, 3000)
    rows = [
        (1, f"{make_prose(2, 7)} {passage}"),
        (2, f"{make_prose(3, 131)} {passage} end"),
        (3, make_prose(4, 3000)),
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, rows), get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    reuse_ratio = {
        doc_id: n_reused / n_chunks
        for doc_id, _, n_chunks, n_reused in collect_rows(encoded_df)
    }
    assert reuse_ratio[1] > 0.8 and reuse_ratio[2] > 0.8 and reuse_ratio[3] == 0


def test_chunk_boundaries_split_words_but_not_characters():
    texts = PackedStrings.of(pa.array([make_prose(1, 5000)]))
    chunks = [
        chunk.decode()
        for chunk in PackedStrings(texts.data, bpe.find_chunk_offsets(texts)).to_list()
    ]
    assert (
        sum(a[-1].isalpha() and b[0].isalpha() for a, b in zip(chunks, chunks[1:]))
        > len(chunks) / 3
    )


def test_byte_level_ids_decode_to_original_text(spark):
    path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, make_edge_case_documents()), path), path
    )
    assert_rows(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in make_edge_case_documents()],
    )


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999, 65])], "doc_id long, ids array<int>"
    )
    assert_rows(
        bpe.decode(encoded_df, get_tokenizer_path(queries.BYTE_TOKENIZER)),
        [(1, ""), (2, "ab")],
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    config = json.loads(Path(get_tokenizer_path(queries.BYTE_TOKENIZER)).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(str(path))


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    digests = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in expected_tokenization(
            queries.WORD_TOKENIZER, sample_rows
        )
    ]
    assert_rows(
        queries.bpe_round_trip(spark, sample_dir).drop("n_chunks", "n_reused"), digests
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    result_df = bpe.round_trip(
        make_documents_df(spark, rows), get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    assert_rows(result_df, [(doc_id, [], 0, 0, "") for doc_id, _ in rows])


def test_duplicate_rows_get_each_shared_chunk_once(spark):
    encoded_df = bpe.encode(
        make_documents_df(spark, [(None, make_prose(1, 600))] * 50),
        get_tokenizer_path(queries.WORD_TOKENIZER),
    )
    [(n_chunks, n_reused, n_rows)] = collect_rows(
        encoded_df.groupBy("n_chunks", "n_reused").count()
    )
    assert n_reused == n_chunks > 1 and n_rows == 50


def test_text_shuffle_is_reused_by_both_joins(tight):
    rows = [
        (doc_id, f"{make_prose(doc_id, 200)} {make_prose(0, 400)}")
        for doc_id in range(1, 5)
    ]
    plan = final_plan(
        bpe.encode(
            make_documents_df(tight, rows), get_tokenizer_path(queries.WORD_TOKENIZER)
        )
    )
    assert "ReusedExchange [doc_id" in plan


def test_many_duplicate_rows_trigger_skew_join(spark):
    session = spark.newSession()
    session.conf.set(cluster.SKEW_THRESHOLD_ROWS.key, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    encoded_df = bpe.encode(
        make_documents_df(session, [(None, make_prose(1, 600))] * 50),
        get_tokenizer_path(queries.WORD_TOKENIZER),
    )
    assert (
        "SortMergeJoin(skew=true) [key_id"
        in final_plan(encoded_df).partition("LeftOuter")[0]
    )


@pytest.mark.parametrize("repeats", [2, 30])
def test_reuse_counts_with_skewed_chunks_and_edge_case_rows(tight, repeats):
    def split_into_chunks(text):
        texts = PackedStrings.of(pa.array([text]))
        return PackedStrings(texts.data, bpe.find_chunk_offsets(texts)).to_list()

    rows = make_edge_case_documents() + [
        (100 + n, f"{make_prose(100 + n, 50)} {make_prose(0, 400)}") for n in range(40)
    ]
    rows += [(None, make_prose(20, 300)), (None, None)] * repeats
    chunks = [split_into_chunks(text) if text else [] for _, text in rows]
    chunk_counts = Counter(chunk for doc_chunks in chunks for chunk in doc_chunks)
    expected = [
        (
            doc_id,
            ids,
            len(doc_chunks),
            sum(chunk_counts[chunk] > 1 for chunk in doc_chunks),
        )
        for (doc_id, ids, _), doc_chunks in zip(
            expected_tokenization(queries.WORD_TOKENIZER, rows), chunks
        )
    ]
    assert_rows(
        bpe.encode(
            make_documents_df(tight, rows), get_tokenizer_path(queries.WORD_TOKENIZER)
        ),
        expected,
    )
