"""Test correlations, graphs and factors against pandas and NumPy results on the full return matrix."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteloom.analytics import factors, peers
from quoteloom.operators import correlation, forest, likely_pairs
from quoteloom.plans.inputs import Inputs
from quoteloom.runtime import BLOCK_RETURNS, TILE_SYMBOLS
from quoteloom.schemas import DOUBLE, STRING, columns
from quoteloom.sources.landed import create_dataframe
from tests.compare import assert_rows, collect_rows, to_pandas


def to_return_matrix(returns) -> pd.DataFrame:
    return to_pandas(returns).pivot(
        index="utc_day", columns="company", values="day_return"
    )


def to_returns_df(spark, matrix: pd.DataFrame):
    stacked = (
        matrix.stack().rename_axis(["day", "company"]).reset_index(name="day_return")
    )
    days = pa.array(19_265 + stacked.day, pa.int32()).cast(pa.date32())
    table = pa.table(
        {"company": stacked.company, "utc_day": days, "day_return": stacked.day_return}
    )
    return spark.createDataFrame(table).repartition(4)


def expected_correlated_pairs(matrix: pd.DataFrame) -> list[tuple]:
    present = matrix.notna().astype(int)
    correlations = matrix.corr(min_periods=30).stack()
    overlap_days = present.T @ present
    return [
        (a, b, value, overlap_days.at[a, b])
        for (a, b), value in correlations[correlations >= 0.6].items()
        if a < b
    ]


def kruskal(edges: list[tuple]) -> tuple[list[tuple], set[frozenset]]:
    components = {node: frozenset([node]) for edge in edges for node in edge[:2]}
    forest_edges = []
    for a, b, weight, *_ in sorted(
        edges, key=lambda edge: (-edge[2], edge[0], edge[1])
    ):
        if components[a] != components[b]:
            forest_edges.append((a, b, weight))
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return forest_edges, set(components.values())


def collect_verified_lsh_pairs(
    returns, matrix: pd.DataFrame, min_recall: float
) -> list[tuple]:
    """Collect the LSH pairs, asserting no false positives, no duplicates and recall of at least `min_recall`."""
    expected = {pair[:2]: pair for pair in expected_correlated_pairs(matrix)}
    actual = collect_rows(peers.find_correlated_pairs(returns))
    assert_rows(actual, [expected[pair] for pair in {pair[:2] for pair in actual}])
    assert len(actual) >= min_recall * len(expected) > 5
    return actual


def test_spanning_forest_is_exact_and_lsh_has_high_recall(market):
    matrix = to_return_matrix(market.returns)
    assert_rows(
        peers.build_maximum_spanning_forest(market.returns),
        kruskal(expected_correlated_pairs(matrix))[0],
    )
    collect_verified_lsh_pairs(market.returns, matrix, 0.9)


def test_lsh_pairs_are_independent_of_partitioning(spark, cramped, sample_dir):
    assert_rows(
        *(
            peers.find_correlated_pairs(Inputs(session, sample_dir).returns)
            for session in (spark, cramped)
        )
    )


def singular_triples(matrix: pd.DataFrame) -> list[tuple]:
    matrix = matrix.loc[:, (matrix.count() >= 30) & (matrix.nunique() > 1)]
    centred = (matrix - matrix.mean()).fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(
        (centred / np.linalg.norm(centred, axis=0)).T, full_matrices=False
    )
    expected = []
    for factor, (vector, value) in enumerate(
        zip(left_vectors.T[:3], singular_values), start=1
    ):
        loadings = vector * value * np.sign(vector[np.abs(vector).argmax()])
        expected += [
            (company, factor, loading, value**2 / len(vector))
            for company, loading in zip(matrix, loadings)
        ]
    return expected


def test_factors_match_leading_singular_vectors(market):
    assert_rows(
        factors.compute_factor_loadings(market.returns),
        singular_triples(to_return_matrix(market.returns)),
    )


def test_factors_converge_on_decades_of_daily_returns(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(8001, 120)) + rng.normal(size=(8001, 2)) @ rng.normal(
        0, 0.4, (2, 120)
    )
    matrix = pd.DataFrame(values / 50, columns=[f"S{n:03}" for n in range(120)])
    assert_rows(
        factors.compute_factor_loadings(to_returns_df(spark, matrix)),
        singular_triples(matrix),
    )


def test_series_constant_on_overlapping_days_has_no_correlation(cramped):
    noise = np.random.default_rng(0).normal(0, 0.02, (70, 2))
    matrix = pd.DataFrame(
        {
            "calm": 0.01,
            "nearly": 0.01 + noise[:, 0] * 1e-5,
            "late": noise[:, 0],
            "short": np.nan,
        }
    )
    matrix.loc[:29, ["calm", "nearly", "late", "short"]] = np.c_[
        noise[:30], [np.nan] * 30, [np.nan, *noise[1:30, 1]]
    ]
    actual = peers.find_top_peers(to_returns_df(cramped, matrix)).where(
        "company IN ('late', 'short')"
    )
    assert_rows(actual, [("late", 1, "nearly", 1.0, 40)])


def test_identical_series_yield_single_spanning_tree_and_factor(spark):
    series = np.random.default_rng(0).normal(0, 0.02, 40)
    returns = to_returns_df(
        spark, pd.DataFrame({f"S{n:03}": series for n in range(120)})
    )
    assert peers.build_maximum_spanning_forest(returns).count() == 119
    assert_rows(
        peers.assign_correlation_groups(returns, returns).drop("company").distinct(),
        [("S000", 120, 119)],
    )
    assert_rows(
        factors.compute_factor_loadings(returns)
        .select("factor", "variance_share")
        .distinct(),
        [(1, 1.0)],
    )


def test_lsh_prunes_most_comparisons_despite_late_listings_and_weekend_trading(spark):
    rng = np.random.default_rng(3)
    num_symbols = 3000
    days = 168
    sector_returns = np.repeat(rng.normal(size=(days, num_symbols // 3)), 3, axis=1)
    values = (
        0.2 * rng.normal(size=(days, 1))
        + 0.75 * sector_returns
        + 0.58 * rng.normal(size=sector_returns.shape)
    )
    values[rng.random(values.shape) < 0.02] = np.nan
    values[np.arange(days) % 7 >= 5, :-1] = np.nan
    values[:, ::5][
        np.arange(days)[:, None] < rng.integers(20, 100, num_symbols // 5)
    ] = np.nan
    matrix = pd.DataFrame(values / 50, columns=[f"S{n:04}" for n in range(num_symbols)])
    expected_pairs = {
        (a, b)
        for start in range(0, num_symbols, 3)
        for (a, b), value in matrix.iloc[:, start : start + 3]
        .corr(min_periods=30)
        .stack()
        .items()
        if a < b and value >= 0.6
    }
    has_late_listing = {
        pair: any(int(company[1:]) % 5 == 0 for company in pair)
        for pair in expected_pairs
    }

    def find_pairs_and_count_comparisons(tile: correlation.Tile) -> pa.Table:
        tile_pairs = tile.pairs(
            *likely_pairs.find_strong_pair_indices(tile, 0.6)
        ).select(["company_a", "company_b"])
        comparison_count = pa.table({"compared": [np.isfinite(tile.correlation).sum()]})
        return pa.concat_tables(
            [tile_pairs, comparison_count], promote_options="default"
        )

    blocks = likely_pairs.assign_candidate_blocks(
        correlation.normalize_returns(to_returns_df(spark, matrix)), 0.6
    )
    schema = "company_a string, company_b string, compared long"
    tile_results = to_pandas(
        correlation.map_tiles(blocks, find_pairs_and_count_comparisons, schema)
    )
    actual_pairs = set(zip(tile_results.company_a, tile_results.company_b))
    for is_late in (False, True):
        assert (
            np.mean(
                [
                    pair in actual_pairs
                    for pair in expected_pairs
                    if has_late_listing[pair] == is_late
                ]
            )
            >= 0.95
        )
    assert tile_results.compared.sum() < 0.5 * num_symbols * (num_symbols - 1) / 2


def make_sector_returns(num_symbols: int, days: int = 120) -> pd.DataFrame:
    """Generate synthetic returns with three symbols per sector. Every fifth symbol is listed late."""
    rng = np.random.default_rng(11)
    sector_returns = np.repeat(rng.normal(size=(days, num_symbols // 3)), 3, axis=1)
    values = 0.8 * sector_returns + 0.6 * rng.normal(size=sector_returns.shape)
    values[:, ::5][
        np.arange(days)[:, None] < rng.integers(10, 70, num_symbols // 5)
    ] = np.nan
    return pd.DataFrame(values / 50, columns=[f"S{n:04}" for n in range(num_symbols)])


def test_lsh_search_replicates_series_per_candidate_not_per_bucket(spark):
    def get_tile_companies(tile: correlation.Tile) -> pa.Table:
        return pa.table(
            {
                "company": pa.concat_arrays(
                    [tile.left["company"], tile.right["company"]]
                ).unique()
            }
        )

    matrix = make_sector_returns(300).assign(
        ALONE=np.random.default_rng(12).normal(0, 0.02, 120)
    )
    blocks = likely_pairs.assign_candidate_blocks(
        correlation.normalize_returns(to_returns_df(spark, matrix)), 0.6
    )
    copy_counts = to_pandas(
        correlation.map_tiles(blocks, get_tile_companies, "company string")
    ).company.value_counts()
    assert (
        copy_counts.max() <= 2 and "ALONE" not in copy_counts and len(copy_counts) > 250
    )


def test_lsh_finds_pairs_with_many_buckets_per_window(spark, monkeypatch):
    monkeypatch.setattr(likely_pairs, "_MAX_BUCKET_SYMBOLS", 16)
    matrix = make_sector_returns(300)
    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_RETURNS.key, 120 * 12)
    assert_rows(
        *(
            collect_verified_lsh_pairs(to_returns_df(session, matrix), matrix, 0.97)
            for session in (spark, small_block_session)
        )
    )


def test_lsh_finds_pairs_despite_outlier_on_non_overlapping_day(spark):
    matrix = make_sector_returns(30)
    matrix.iloc[100] = [1e6, np.nan, np.nan] * 10
    collect_verified_lsh_pairs(to_returns_df(spark, matrix), matrix, 1)


def test_exact_search_replicates_series_per_block_not_per_tile(spark):
    values = np.random.default_rng(6).normal(0, 0.02, (50, 600))
    session = spark.newSession()
    session.conf.set(TILE_SYMBOLS.key, 2)
    session.conf.set(BLOCK_RETURNS.key, 50 * 20)
    returns = to_returns_df(
        session, pd.DataFrame(values, columns=[f"S{n:03}" for n in range(600)])
    )
    assert_rows(
        correlation.assign_all_pair_blocks(correlation.normalize_returns(returns))
        .select("partners")
        .distinct(),
        [(30,)],
    )


def test_task_does_not_duplicate_blocks_in_memory(spark):
    def get_allocated_bytes(tile: correlation.Tile) -> pa.Table:
        return pa.table({"held": [pa.total_allocated_bytes()]})

    session = spark.newSession()
    matrix = make_sector_returns(600)
    session.conf.set(TILE_SYMBOLS.key, 40)
    single_block_cols = {"bucket": F.lit(0), "block": F.lit(0), "partners": F.lit(1)}
    blocks = correlation.normalize_returns(to_returns_df(session, matrix)).withColumns(
        single_block_cols
    )
    block_bytes = 12 * matrix.count().sum()
    assert (
        to_pandas(
            correlation.map_tiles(blocks, get_allocated_bytes, "held long")
        ).held.max()
        < 1.5 * block_bytes
    )


def test_full_tile_is_exact_with_bounded_peak_memory(spark):
    matrix = make_sector_returns(1020, days=110)
    normalized = correlation.normalize_returns(to_returns_df(spark, matrix)).toArrow()
    batch = normalized.sort_by("company").combine_chunks().to_batches()[0]
    tracemalloc.start()
    try:
        tile = correlation._compute_tile(batch, batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * tile.correlation.nbytes
    expected = np.where(np.tri(1020, dtype=bool), np.nan, matrix.corr(min_periods=30))
    np.testing.assert_allclose(tile.correlation, expected, rtol=0, atol=1e-12)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_spanning_forest_and_components_handle_long_chains_and_ties(request, session):
    rng = Random(5)
    edges = {(f"chain{n:02}", f"chain{n + 1:02}"): n / 100 for n in range(40)}
    edges |= {("hub", f"spoke{n}"): 0.7 for n in range(20)}
    for _ in range(150):
        edges[tuple(sorted(f"net{n}" for n in rng.sample(range(90), 2)))] = rng.choice(
            [0.6, 0.7, 0.8]
        )
    rows = [(*pair, weight) for pair, weight in edges.items()]
    schema = columns(company_a=STRING, company_b=STRING, correlation=DOUBLE)
    edges_df = create_dataframe(request.getfixturevalue(session), rows, schema)

    expected_forest, expected_components = kruskal(rows)
    assert_rows(forest.maximum_spanning_forest(edges_df), expected_forest)
    assert (
        set(
            to_pandas(forest.connected_components(edges_df))
            .groupby("root")
            .node.agg(frozenset)
        )
        == expected_components
    )
