"""Maximum spanning forest and connected components of a graph, using Boruvka's algorithm.

In each pass, every component selects its best edge and the components joined by those edges are contracted.
This at least halves the component count, regardless of graph diameter. Passes run as Spark joins until the
remaining edge count fits in one block, then a single task finishes the computation in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.runtime import BLOCK_ROWS, materialize

EDGE_COLUMNS = ["company_a", "company_b", "correlation"]


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of forest edges and each node's component. Edges are node index pairs, sorted best first."""
    node_ids = np.arange(num_nodes)
    component = node_ids
    in_forest = np.zeros(len(src), bool)
    active_edges = np.arange(len(src))
    while (
        active_edges := active_edges[
            component[src[active_edges]] != component[dst[active_edges]]
        ]
    ).size:
        best_edge = np.full(num_nodes, len(src))
        for endpoints in (src, dst):
            np.minimum.at(best_edge, component[endpoints[active_edges]], active_edges)
        roots = np.flatnonzero(best_edge < len(src))
        in_forest[best_edge[roots]] = True
        parent = node_ids.copy()
        parent[roots] = (
            component[src[best_edge[roots]]] + component[dst[best_edge[roots]]] - roots
        )
        parent = np.where(
            parent[parent] == node_ids, np.minimum(parent, node_ids), parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        component = parent[component]
    return in_forest, component


def _finish_in_memory(edges: pa.Table) -> pa.Table:
    """Run the remaining passes in memory, returning forest edges and node roots as in :func:`_run_boruvka_passes`."""
    edges = edges.sort_by(
        [
            ("correlation", "descending"),
            ("company_a", "ascending"),
            ("company_b", "ascending"),
        ]
    )
    nodes = pc.unique(pa.chunked_array(edges["u"].chunks + edges["v"].chunks))
    in_forest, component = find_spanning_edges(
        *(pc.index_in(edges[col], nodes).to_numpy() for col in "uv"), len(nodes)
    )
    roots = pa.table({"node": nodes, "root": nodes.take(component)})
    return pa.concat_tables(
        [edges.select(EDGE_COLUMNS).filter(in_forest), roots], promote_options="default"
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` by pointer jumping.

    Every path ends in a two-node cycle; the smaller of the two nodes becomes the root.
    """
    while True:
        next_hops = parents.select(
            F.col("node").alias("root"), F.col("root").alias("next")
        )
        target = F.when(
            F.col("next") == F.col("node"), F.least("node", "root")
        ).otherwise(F.col("next"))
        parents = materialize(
            parents.join(next_hops, "root").select(
                "node", target.alias("root"), (target != F.col("root")).alias("moved")
            )
        )
        if parents.where("moved").isEmpty():
            return parents.drop("moved")


def _run_boruvka_passes(edges: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the edges added to the forest and the ``node`` to ``root`` mapping for each pass."""
    rank = F.struct((-F.col("correlation")).alias("weakness"), *EDGE_COLUMNS)
    best_edge_cols = [f"best.{name}" for name in EDGE_COLUMNS]
    edges = materialize(
        edges.select(
            F.col("company_a").alias("u"), F.col("company_b").alias("v"), *EDGE_COLUMNS
        )
    )
    while edges.count() > BLOCK_ROWS.of(edges.sparkSession):
        symmetric = edges.unionByName(
            edges.select(F.col("v").alias("u"), F.col("u").alias("v"), *EDGE_COLUMNS)
        )
        best_edges = materialize(
            symmetric.groupBy("u").agg(
                F.min(rank).alias("best"), F.min_by("v", rank).alias("v")
            )
        )
        roots = _find_roots(
            best_edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        )
        yield best_edges.select(*best_edge_cols).distinct(), roots

        contracted = edges.join(roots.toDF("u", "root_u"), "u").join(
            roots.toDF("v", "root_v"), "v"
        )
        edges = materialize(
            contracted.where(F.col("root_u") != F.col("root_v"))
            .groupBy(
                F.least("root_u", "root_v").alias("u"),
                F.greatest("root_u", "root_v").alias("v"),
            )
            .agg(F.min(rank).alias("best"))
            .select("u", "v", *best_edge_cols)
        )
    schema = "company_a string, company_b string, correlation double, node string, root string"
    result = edges.groupBy(F.lit(True).alias("fits")).applyInArrow(
        lambda table: _finish_in_memory(table), schema
    )
    yield result.where(F.col("node").isNull()).select(*EDGE_COLUMNS), result.where(
        F.col("node").isNotNull()
    ).select("node", "root")


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest weighted by correlation, breaking ties by ascending company names."""
    return reduce(
        DataFrame.unionByName,
        [forest_edges for forest_edges, _ in _run_boruvka_passes(edges)],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` that identifies its connected component."""

    def compose_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("root", "next"), "root", "left")
        return joined.select("node", F.coalesce("next", "root").alias("root"))

    root_mappings = [roots for _, roots in _run_boruvka_passes(edges)]
    return reduce(
        lambda acc, mapping: compose_mappings(mapping, acc), reversed(root_mappings)
    )
