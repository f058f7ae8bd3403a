"""Segment gamers by the local times of day at which they log in.

Implements k-means with one aggregation per Lloyd iteration. MLlib's version is randomly initialised,
may leave a cluster empty, and fails when there are fewer distinct points than clusters, which makes
it unsuitable for segments that are recomputed daily.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import TIMES_OF_DAY
from playtrail.sources.scratch import spill

# K-means has converged once at most this fraction of gamers would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005

Centroids = Sequence[Sequence[float]]


class _ClusterSummary(NamedTuple):
    gamers: int
    mean: Sequence[float]
    newcomers: int = 0
    # A member vector that differs from the mean, or None if all members are identical.
    outlier: Sequence[float] | None = None


def build_habit_vectors(enhanced: DataFrame) -> DataFrame:
    """Return each gamer's login count (``logins``) and the fraction in each time of day (``shares``)."""
    shares_sql = ", ".join(
        f"count_if(tod_name = '{name}') / count(*)" for name in TIMES_OF_DAY
    )
    return (
        enhanced.filter("game_event_name = 'login' AND gamer_name IS NOT NULL")
        .groupBy("gamer_name")
        .agg(
            F.count("*").alias("logins"), F.expr(f"array({shares_sql})").alias("shares")
        )
    )


def cluster_habits(enhanced: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each gamer's ``cluster_id`` and ``distance`` to that cluster's centroid.

    No cluster is empty. Fewer than ``num_clusters`` are returned only if there are fewer distinct vectors.
    """
    vectors = spill(build_habit_vectors(enhanced))
    shares = F.col("shares")
    peak_time_of_day = F.array_position(shares, F.array_max(shares))
    seeds = _init_centroids(
        _summarise_clusters(vectors, peak_time_of_day, peak_time_of_day), num_clusters
    )
    cluster_id, centroids = (
        _run_kmeans(vectors, seeds, num_clusters) if seeds else (F.lit(0), [[0.0]])
    )
    return vectors.withColumn("cluster_id", cluster_id).select(
        "gamer_name",
        "logins",
        "cluster_id",
        F.sqrt(F.get(_squared_distances(centroids), "cluster_id")).alias("distance"),
    )


def _init_centroids(clusters: list[_ClusterSummary], num_clusters: int) -> Centroids:
    """Compute initial centroids by merging the peak time-of-day groups using Ward's criterion."""

    def compute_merge_cost(pair: tuple[_ClusterSummary, _ClusterSummary]) -> float:
        a, b = pair
        return (
            np.sum(np.subtract(a.mean, b.mean) ** 2)
            * a.gamers
            * b.gamers
            / (a.gamers + b.gamers)
        )

    while len(clusters) > num_clusters:
        a, b = min(combinations(clusters, 2), key=compute_merge_cost)
        mean = np.average([a.mean, b.mean], axis=0, weights=[a.gamers, b.gamers])
        clusters = [c for c in clusters if c is not a and c is not b]
        clusters.append(_ClusterSummary(a.gamers + b.gamers, mean.tolist()))
    return [c.mean for c in clusters]


def _run_kmeans(
    vectors: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm to convergence and return the cluster assignment and its exact centroids."""
    unassigned = F.lit(-1)
    assignment = unassigned
    while True:
        nearest = _nearest_centroid(centroids)
        clusters = _summarise_clusters(vectors, nearest, assignment)
        if sum(c.newcomers for c in clusters) <= CONVERGENCE_TOLERANCE * sum(
            c.gamers for c in clusters
        ):
            return assignment, centroids
        # Dropping an empty cluster or adding a centroid changes the ids, so reset the convergence check.
        assignment = nearest if len(clusters) == len(centroids) else unassigned
        centroids = [c.mean for c in clusters]
        outliers = [c.outlier for c in clusters if c.outlier]
        if len(centroids) < num_clusters and outliers:
            assignment = unassigned
            centroids = [*centroids, outliers[0]]


def _summarise_clusters(
    vectors: DataFrame, cluster_id: Column, previous_cluster_id: Column
) -> list[_ClusterSummary]:
    """Return one summary per cluster, sorted by cluster id."""
    means_sql = ", ".join(f"avg(shares[{i}])" for i in range(len(TIMES_OF_DAY)))
    summaries = (
        vectors.select(
            "shares", cluster_id.alias("now"), previous_cluster_id.alias("earlier")
        )
        .groupBy("now")
        .agg(
            F.count("*"),
            F.expr(f"array({means_sql})"),
            F.expr("count_if(now != earlier)"),
            F.expr("nullif(max(shares), min(shares))"),
        )
    )
    return [_ClusterSummary(*summary[1:]) for summary in sorted(summaries.collect())]


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = (
        " + ".join(f"pow(shares[{i}] - {x!r}D, 2)" for i, x in enumerate(c))
        for c in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
