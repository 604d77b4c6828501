"""Cluster companies by price level, trading volume and volatility."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.star import StarSchema
from marketbars.sources.scratch import materialize

FEATURES = ("log_price", "log_volume", "swing")

_NUM_MICROCLUSTERS = 100
_MICROCLUSTER_ITERATIONS = 3
# Relative cost changes and squared distances below these respective limits are rounding error.
_CONVERGENCE_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-20


def company_profiles(star: StarSchema, min_bars: int = 20) -> DataFrame:
    """Compute each company's log mean close, log mean volume and median range-to-close ratio."""
    profiles_df = (
        star.facts.filter("close_price > 0 AND volume > 0 AND daily_range >= 0")
        .withColumn("close", F.col("close_price").cast("double"))
        .groupBy("company_id")
        .agg(
            F.log(F.avg("close")).alias("log_price"),
            F.log(F.avg("volume")).alias("log_volume"),
            F.expr("median(daily_range / close) AS swing"),
            F.count("*").alias("bars"),
        )
        .filter(F.col("bars") >= min_bars)
    )
    return star.with_company(profiles_df, "symbol").select("symbol", *FEATURES)


def segment_companies(
    star: StarSchema, clusters: int = 5, starts: int = 50, seed: int = 0
) -> DataFrame:
    """Assign a `cluster` to each company profile using k-means on the standardised features.

    A single k-means run may converge to a poor local optimum, and each restart takes many passes
    over the data. Spark therefore reduces the companies to 100 coarse microclusters, and restarts
    run on those. The best run's centroids are then refined on all companies until convergence.
    """
    profiles_df = materialize(company_profiles(star))
    moments = profiles_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles_df.withColumn("cluster", F.lit(0))
    points_df = profiles_df.withColumn("point", _standardise_features(moments))
    micro_centroids, sizes = _build_microclusters(points_df, seed)
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _run_weighted_kmeans(micro_centroids, sizes, clusters, rng)
        for _ in range(starts)
    )
    nearest = _nearest_centroid(_refine_centroids(points_df, centroids, clusters))
    return points_df.select("symbol", *FEATURES, nearest["cluster"].alias("cluster"))


def _build_microclusters(
    points_df: DataFrame, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and company count of each non-empty microcluster."""
    vectors_df = points_df.select(array_to_vector("point").alias("features"))
    model = KMeans(
        k=_NUM_MICROCLUSTERS, maxIter=_MICROCLUSTER_ITERATIONS, seed=seed
    ).fit(vectors_df)
    sizes = np.array(model.summary.clusterSizes)
    non_empty = np.flatnonzero(sizes)
    return np.array(model.clusterCenters())[non_empty], sizes[non_empty]


def _run_weighted_kmeans(
    points: np.ndarray, sizes: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means once and return the sum of squared distances and the centroids."""
    centroids = rng.permutation(points)[:clusters]
    cost = np.inf
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        prev_cost = cost
        cost = distances.min(axis=1) @ sizes
        if cost >= prev_cost:
            return cost, centroids.tolist()
        assignments = distances.argmin(axis=1)
        weights = sizes * (assignments == np.unique(assignments)[:, None])
        centroids = weights @ points / weights.sum(axis=1, keepdims=True)


def _standardise_features(moments: Sequence[Sequence[float]]) -> Column:
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    return F.array(*z_scores)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` and `cluster` of the centroid nearest `point`."""

    def squared_distance_expr(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centroid)
        )

    candidates = (
        f"struct({squared_distance_expr(centroid)} AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _refine_centroids(
    points_df: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence and return the centroids in ascending order.

    K-means can end with fewer than `k` clusters. The point farthest from its centroid then becomes
    a new centroid, until there are `k` or every point is a centroid.
    """
    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(FEATURES))))
    cost = math.inf
    while True:
        cluster_stats = (
            points_df.select("point", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.cluster")
            .agg(
                mean.alias("mean"),
                F.sum("nearest.distance").alias("cost"),
                F.max(F.struct("nearest.distance", "point")).alias("farthest"),
            )
            .collect()
        )
        prev_cost = cost
        cost = sum(row.cost for row in cluster_stats)
        max_distance, farthest_point = max(row.farthest for row in cluster_stats)
        needs_centroid = len(cluster_stats) < k and max_distance > _ROUNDING_TOLERANCE
        if (
            not needs_centroid
            and prev_cost - cost <= _CONVERGENCE_TOLERANCE * cost + _ROUNDING_TOLERANCE
        ):
            return sorted(centroids[row.cluster] for row in cluster_stats)
        centroids = (
            sorted(row.mean for row in cluster_stats)
            + [farthest_point] * needs_centroid
        )
