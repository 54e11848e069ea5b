from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quoteloom.llm import importance, queries
from tests.compare import assert_rows, collect_rows, to_pandas
from tests.llm.texts import (
    make_documents_df,
    collect_ids_and_texts,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_documents,
    make_prose,
    split,
)


def weights(spark, n_rows):
    """Build a DataFrame of log weights in which odd ids have three times the weight of even ids."""
    id_col = F.col("id")
    return spark.range(n_rows).select(
        id_col.alias("key_id"),
        id_col.alias("key_text"),
        (id_col % 2 * math.log(3)).alias("log_weight"),
    )


@pytest.mark.parametrize("k", [0, 1, 777, 20_000, 30_000])
def test_keeps_exactly_top_k_sampling_keys(spark, k):
    ranked = to_pandas(importance.gumbel_top_k(weights(spark, 20_000), k)).sort_values(
        "sampling_key", ascending=False
    )
    assert ranked["kept"].tolist() == [rank < k for rank in range(20_000)]


def test_samples_rows_in_proportion_to_weight(spark):
    sample_dfs = (
        importance.gumbel_top_k(weights(spark, 200_000), 2000, seed) for seed in (1, 2)
    )
    first_ids, second_ids = (to_pandas(df.where("kept"))["key_id"] for df in sample_dfs)
    assert (first_ids % 2).mean() == pytest.approx(0.75, abs=0.03) and len(
        set(first_ids) & set(second_ids)
    ) < 100


def test_ngram_counts_cover_every_word_of_every_row(spark):
    counts = importance.count_ngrams(
        make_documents_df(spark, make_edge_case_documents())
    )
    assert counts.sum() == 4 * sum(
        len(split(text)) for _, text in make_edge_case_documents()
    )
    assert (
        counts
        == importance.count_ngrams(
            make_documents_df(spark, make_edge_case_documents(), 7)
        )
    ).all()


def test_selection_generalises_to_held_out_documents(spark, sample_dir):
    docs_df = queries.read_documents(spark, sample_dir)
    labels_df = queries.read_labels(spark, sample_dir)
    selection_df = importance.select_by_importance(
        docs_df, labels_df.where("doc_id % 3 > 0")
    )
    keep_rate = (
        to_pandas(selection_df.join(labels_df, "doc_id").where("doc_id % 3 = 0"))
        .groupby("quality")["kept"]
        .mean()
    )
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_filter_returns_selected_rows_unchanged(spark):
    high_quality = [(n, make_prose(n, 5 + 9 * n)) for n in range(60)]
    high_quality += [
        (None, make_prose(70, 50)),
        high_quality[0],
        (71, make_prose(71, 60_000)),
    ]
    low_quality = [(100 + n, make_low_quality_text(n)) for n in range(16)] + [
        (None, make_low_quality_text(20)),
        (200, None),
        (201, " "),
    ]
    labels = (
        [(n, 1) for n in range(30)]
        + [(100 + n, 0) for n in range(8)]
        + [(40, None), (None, 0)]
    )
    filtered_df = importance.filter_by_importance(
        make_documents_df(spark, high_quality + low_quality),
        make_labels_df(spark, "quality", labels),
    )
    assert_rows(collect_ids_and_texts(filtered_df), high_quality)


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    selection_df = importance.select_by_importance(
        make_documents_df(spark, make_edge_case_documents()),
        make_labels_df(spark, "quality", []),
    )
    assert_rows(
        selection_df.select("doc_id", "kept"),
        [(doc_id, bool(split(text))) for doc_id, text in make_edge_case_documents()],
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            importance.select_by_importance(
                make_documents_df(spark, []), make_labels_df(spark, "quality", [(1, 1)])
            )
        )
        == []
    )
