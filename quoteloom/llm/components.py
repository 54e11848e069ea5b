"""Connected components using Spark joins, based on the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.cluster import lookup_join, materialize_to_parquet


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given integer edges ``a`` to ``b``.

    Roots themselves are omitted. Each iteration keeps a node's edge to its smallest neighbour, shortcuts it to that
    neighbour's smallest neighbour, and reattaches the node's other edges to smaller nodes to those neighbours. Path
    lengths halve and the edge count never grows, until every component is a star.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        return materialize_to_parquet(
            pairs.where("a != b")
            .groupBy(*endpoints)
            .agg(F.max("moved").alias("moved")),
            "links",
        )

    edges = canonicalize_edges(edges.withColumn("moved", F.lit(True)))
    while edges.where("moved").count():
        min_neighbours = materialize_to_parquet(
            edges.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
        )
        edges = lookup_join(edges, min_neighbours, "node", ["root"])
        edges = lookup_join(
            edges, min_neighbours.toDF("root", "onward"), "root", ["node"]
        )
        is_min_neighbour = F.col("root") == F.col("least")
        edges = canonicalize_edges(
            edges.select(
                F.when(is_min_neighbour, F.col("node"))
                .otherwise(F.col("least"))
                .alias("a"),
                F.coalesce("onward", "root").alias("b"),
                (~is_min_neighbour | F.col("onward").isNotNull()).alias("moved"),
            )
        )
    return edges.drop("moved")
