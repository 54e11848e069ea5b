"""Cluster symbols by price level, turnover and volatility so that experiments can handle similar symbols together."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import is_non_constant
from quoteloom.operators import prices
from quoteloom.operators.prices import MIN_RETURNS
from quoteloom.runtime import materialize

FEATURES = ("log_price", "log_turnover", "mean_move")
_SYMBOLS_PER_PARTITION = 100_000


def build_symbol_features(closes: DataFrame) -> DataFrame:
    """Compute the three clustering features for each symbol with at least ``MIN_RETURNS`` returns."""
    turnover = F.col("c") * F.greatest("v", F.lit(0.0))
    return (
        prices.with_returns(closes)
        .groupBy("company")
        .agg(
            F.avg(F.log("c")).alias("log_price"),
            F.avg(F.log1p(turnover)).alias("log_turnover"),
            F.avg(F.abs("day_return")).alias("mean_move"),
            F.count("day_return").alias("returns"),
        )
        .where(F.col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def refine_kmeans(
    points: DataFrame,
    feature_cols: list[Column],
    centroids: list[list[float]],
    num_clusters: int,
) -> Column:
    """Run Lloyd's algorithm from ``centroids`` until the cost stops decreasing, and return each point's cluster.

    While fewer than ``num_clusters`` clusters are non-empty, the point furthest from its centroid seeds a new one.
    Requires at least ``num_clusters`` distinct points.
    """
    previous_cost = math.inf
    while True:
        squared_distances = F.array(
            *(
                sum((x - c) * (x - c) for x, c in zip(feature_cols, centroid))
                for centroid in centroids
            )
        )
        min_squared_distance = F.array_min(squared_distances)
        cluster_id = (
            F.array_position(squared_distances, min_squared_distance) - 1
        ).cast("int")
        cluster_stats = points.groupBy(cluster_id).agg(
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.sum(min_squared_distance).alias("cost"),
            F.max(F.array(min_squared_distance, *feature_cols)).alias("furthest"),
        )
        cluster_stats = sorted(cluster_stats.collect())
        centroids, cost = [row.mean for row in cluster_stats], sum(
            row.cost for row in cluster_stats
        )
        if len(cluster_stats) < num_clusters:
            centroids.append(max(row.furthest for row in cluster_stats)[1:])
        elif cost >= previous_cost:
            return cluster_id
        previous_cost = cost


def cluster_symbols(closes: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each symbol's features and ``cluster_id``, running k-means to convergence on unit-variance features."""
    symbol_features = materialize(build_symbol_features(closes))
    stddev_exprs = [
        F.when(is_non_constant(name), F.stddev_pop(name)) for name in FEATURES
    ]
    symbol_count, *stddevs = symbol_features.agg(F.count("*"), *stddev_exprs).collect()[
        0
    ]
    scaled_cols = [
        F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_cols:
        return symbol_features.withColumn("cluster_id", F.lit(0))

    # K-means initialization samples per partition, so deterministic partitioning and ordering keep it reproducible.
    repartitioned = symbol_features.repartition(
        symbol_count // _SYMBOLS_PER_PARTITION + 1, "company"
    ).sortWithinPartitions("company")
    points = materialize(repartitioned)
    vectors = points.select(array_to_vector(F.array(*scaled_cols)).alias("features"))
    centroids = (
        KMeans(k=num_clusters, initSteps=4, maxIter=500, seed=0)
        .fit(vectors)
        .clusterCenters()
    )
    effective_k = points.select(*scaled_cols).distinct().limit(num_clusters).count()
    return points.withColumn(
        "cluster_id",
        refine_kmeans(
            points,
            scaled_cols,
            [centroid.tolist() for centroid in centroids],
            effective_k,
        ),
    )
