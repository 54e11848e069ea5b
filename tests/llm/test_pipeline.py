"""Tests for the pipeline stages from raw documents to packed sequences. All credentials here are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quoteloom.llm import queries
from quoteloom.llm.cluster import materialize_to_parquet
from tests.compare import assert_rows, physical_plan, collect_rows
from tests.llm.texts import (
    make_documents_df,
    collect_ids_and_texts,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_documents,
    make_prose,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, data_dir, rows, known) -> str:
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, "quality", known).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    clean_docs = {n: make_prose(n, 30 + 40 * n) for n in range(40)}
    dropped_by_stage = {
        "quality_classifier": {
            **{100 + n: make_low_quality_text(n) for n in range(12)},
            199: None,
        },
        "exact_dedup": {200: clean_docs[3], 201: clean_docs[3].replace(" ", "\n", 1)},
        "simhash_near_dedup": {300: f"{clean_docs[39]} bado"},
    }
    docs_with_secrets = {
        400: f"{make_prose(50, 60)} password=made-up-value {make_prose(51, 60)}"
    }
    remaining = (
        clean_docs
        | docs_with_secrets
        | {
            doc_id: text
            for texts in dropped_by_stage.values()
            for doc_id, text in texts.items()
        }
    )
    data_dir = write_data_dir(
        spark,
        tmp_path,
        remaining.items(),
        [(n, int(n < 100)) for n in (*range(20), *range(100, 108))],
    )

    docs_df = queries.read_documents(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_schema = docs_df.schema
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in dropped_by_stage.get(name, ())
        }
        if name == "secret_scan":
            remaining[400] = remaining[400].replace("made-up-value", "[REDACTED]")
        assert docs_df.schema == input_schema
        assert_rows(
            docs_df,
            [
                (doc_id, text, None, "web", len(text))
                for doc_id, text in remaining.items()
            ],
        )
    packed_dfs = corpus_pipeline.run(spark, data_dir), queries.pack_documents(docs_df)
    assert_rows(*(df.drop("sequence_id", "offset") for df in packed_dfs))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_edge_case_rows_and_columns(spark, tmp_path, stage):
    output_rows = collect_ids_and_texts(
        stage(
            spark,
            make_documents_df(spark, make_edge_case_documents()),
            write_data_dir(spark, tmp_path, [], [(5, 1)]),
        )
    )
    assert (
        {make_edge_case_documents()[4], make_edge_case_documents()[-1]}
        <= set(output_rows)
        <= set(make_edge_case_documents())
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    "query",
    [queries.secret_findings, queries.exact_dedup, queries.quality_rule_verdicts],
)
def test_native_operators_run_no_python_on_executors(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert not [
        node for node in ("Python", "Pandas", "Arrow", "ExistingRDD") if node in plan
    ]
