"""Peer analysis based on return correlations. Takes the output of ``operators.prices.returns``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import zero_if_null
from quoteloom.operators import forest
from quoteloom.operators.correlation import (
    Tile,
    assign_all_pair_blocks,
    map_tiles,
    normalize_returns,
)
from quoteloom.operators.likely_pairs import (
    assign_candidate_blocks,
    find_strong_pair_indices,
)
from quoteloom.runtime import materialize

STRONG_CORRELATION_THRESHOLD = 0.6


def _find_top_peers_in_tile(tile: Tile, top_n: int) -> pa.Table:
    """Return each symbol's top peers in the tile. Symbols are sorted, so ``argmax`` breaks ties by smallest name."""
    peer_tables = []
    for symbols, peers, correlation, shared_days in (
        (
            tile.left["company"],
            tile.right["company"],
            tile.correlation,
            tile.shared_days,
        ),
        (
            tile.right["company"],
            tile.left["company"],
            tile.correlation.T,
            tile.shared_days.T,
        ),
    ):
        remaining = np.ascontiguousarray(
            np.where(np.isnan(correlation), -np.inf, correlation)
        )
        for _ in range(top_n):
            peer_indices = remaining.argmax(axis=1)
            rows = np.flatnonzero(
                remaining[np.arange(len(symbols)), peer_indices] > -np.inf
            )
            cells = (rows, peer_indices[rows])
            values = [
                symbols.take(rows),
                peers.take(peer_indices[rows]),
                correlation[cells],
                shared_days[cells].astype(np.int64),
            ]
            peer_tables.append(
                pa.table(values, ["company", "peer", "correlation", "shared_days"])
            )
            remaining[cells] = -np.inf
    return pa.concat_tables(peer_tables)


def find_top_peers(returns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each symbol's ``top_n`` most correlated peers, using an exact search."""
    schema = "company string, peer string, correlation double, shared_days long"
    candidates = map_tiles(
        assign_all_pair_blocks(normalize_returns(returns)),
        lambda tile: _find_top_peers_in_tile(tile, top_n),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("company").orderBy(F.desc("correlation"), "peer")
    )
    ranked = candidates.select(
        "company", rank.alias("place"), "peer", "correlation", "shared_days"
    )
    return ranked.where(F.col("place") <= top_n)


def find_correlated_pairs(
    returns: DataFrame, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return unique pairs with a correlation of at least ``threshold``. A few may be missed, but values are exact."""
    return map_tiles(
        assign_candidate_blocks(normalize_returns(returns), threshold),
        lambda tile: tile.pairs(*find_strong_pair_indices(tile, threshold)),
        "company_a string, company_b string, correlation double, shared_days long",
    )


def _build_tile_spanning_forest(tile: Tile, threshold: float) -> pa.Table:
    """Return the tile's maximum spanning forest and each symbol's degree (``links``) within the tile.

    An edge excluded from its tile's forest cannot be in the global forest. Each tile therefore emits
    fewer edges than it has symbols, even if the graph is complete.
    """
    rows, columns = np.nonzero(tile.correlation >= threshold)
    blocks = [tile.left] if tile.left is tile.right else [tile.left, tile.right]
    symbols = pa.concat_arrays([block["company"] for block in blocks])
    symbol_ranks = np.argsort(pc.sort_indices(symbols).to_numpy())
    src = symbol_ranks[rows]
    dst = symbol_ranks[columns + len(symbols) - len(tile.right)]
    edge_order = np.lexsort(
        (np.maximum(src, dst), np.minimum(src, dst), -tile.correlation[rows, columns])
    )
    forest_indices = edge_order[
        forest.find_spanning_edges(src[edge_order], dst[edge_order], len(symbols))[0]
    ]
    degrees = np.bincount(np.concatenate([src, dst]), minlength=len(symbols))[
        symbol_ranks
    ]
    degree_table = pa.table({"company": symbols, "links": degrees}).filter(degrees > 0)
    forest_edges = tile.pairs(rows[forest_indices], columns[forest_indices]).select(
        forest.EDGE_COLUMNS
    )
    return pa.concat_tables([forest_edges, degree_table], promote_options="default")


def _build_local_spanning_forests(returns: DataFrame, threshold: float) -> DataFrame:
    schema = "company_a string, company_b string, correlation double, company string, links long"
    return map_tiles(
        assign_all_pair_blocks(normalize_returns(returns)),
        lambda tile: _build_tile_spanning_forest(tile, threshold),
        schema,
    )


def build_maximum_spanning_forest(
    returns: DataFrame, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Build the maximum spanning forest of the graph of correlations at or above ``threshold``."""
    return forest.maximum_spanning_forest(
        _build_local_spanning_forests(returns, threshold).where(
            F.col("company").isNull()
        )
    )


def assign_correlation_groups(
    returns: DataFrame,
    companies: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Assign each company to its connected component in the correlation graph, named after its smallest symbol."""
    local_forests = materialize(_build_local_spanning_forests(returns, threshold))
    roots = forest.connected_components(
        local_forests.where(F.col("company").isNull())
    ).withColumnRenamed("node", "company")
    members = materialize(
        companies.select("company")
        .unionByName(
            local_forests.where(F.col("company").isNotNull()).select(
                "company", "links"
            ),
            allowMissingColumns=True,
        )
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("company")
        .agg(
            F.coalesce(F.max("root"), "company").alias("root"),
            zero_if_null(F.sum("links")).alias("links"),
        )
    )
    groups = members.groupBy("root").agg(
        F.min("company").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(groups, "root").select(
        "company", "group_name", "group_size", "links"
    )
