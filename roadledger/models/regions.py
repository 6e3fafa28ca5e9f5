"""Cluster conflict positions into regions with k-means.

Spark ML's k-means samples its initial centres per partition, so its result depends on how the input is
partitioned. Here they are seeded from a coarse grid summary of the positions, which is independent of
partitioning. The seeds are close enough to convergence that only a few passes over the positions are needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct, xxhash64

from roadledger.plans.geography import geolocated_conflicts
from roadledger.schema import POSITION
from roadledger.session import checkpoint

# At this resolution the area has about 3,000 cells, which bounds the size of the summary.
_SUMMARY_CELL_DEGREES = 0.25
_CONVERGENCE_TOLERANCE_DEGREES = 0.02
_SEEDING_ATTEMPTS = 10
_SEEDING_STEPS = 30


def cluster_conflicts(
    archive: DataFrame, n_regions: int = 8, seed: int = 42
) -> DataFrame:
    """Return each geolocated conflict with the ``cluster_id`` and position of its nearest centre.

    Distances are Euclidean, in degrees.
    """
    conflicts = geolocated_conflicts(archive).select("row_id", *POSITION)
    centres = fit_centres(
        checkpoint(conflicts.groupBy(*POSITION).count()), n_regions, seed
    )
    return conflicts.withColumn("nearest", _nearest_centre(centres)).select(
        "row_id",
        *POSITION,
        "nearest.cluster_id",
        "nearest.centre_lat",
        "nearest.centre_lon",
    )


def fit_centres(sites: DataFrame, n_regions: int, seed: int) -> np.ndarray:
    """Fit cluster centres to distinct positions weighted by ``count``.

    Returns fewer than ``n_regions`` centres only if there are fewer positions than that.
    """
    summary = _compute_centroids(
        sites, struct(*(floor(col(name) / _SUMMARY_CELL_DEGREES) for name in POSITION))
    )
    if len(summary) == 0:
        return np.zeros((1, 2))
    if len(summary) >= n_regions:
        centres = _seed_centres(
            summary[:, :2], summary[:, 2], n_regions, np.random.default_rng(seed)
        )
    else:
        centres = np.array(
            sites.select(*POSITION)
            .orderBy(xxhash64(lit(seed), *POSITION))
            .take(n_regions)
        )

    while True:
        centroids = _compute_centroids(sites, _nearest_centre(centres)["cluster_id"])[
            :, :2
        ]
        if len(centroids) < len(centres):
            # Reseed empty clusters at the positions farthest from their nearest centre.
            farthest = sites.select(*POSITION).orderBy(
                _nearest_centre(centroids)["distance"].desc(), *POSITION
            )
            centroids = np.vstack(
                [centroids, farthest.take(len(centres) - len(centroids))]
            )
        elif np.abs(centroids - centres).max() <= _CONVERGENCE_TOLERANCE_DEGREES:
            return centres
        centres = centroids


def _compute_centroids(sites: DataFrame, group_key: Column) -> np.ndarray:
    """Return the weighted mean latitude and longitude, and the total weight, of each group.

    Sums use decimals so that the result does not depend on row order.
    """
    weight = col("count").cast("decimal(14,0)")
    sums = [
        F.sum(col(name).cast("decimal(12,9)") * weight).cast("double")
        for name in POSITION
    ]
    groups = sites.groupBy(group_key.alias("group")).agg(
        *(total / F.sum("count") for total in sums), F.sum("count")
    )
    return np.array([row[1:] for row in sorted(groups.collect())], dtype=float).reshape(
        -1, 3
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    candidates = (
        f"named_struct('distance', pow(latitud - {lat}D, 2) + pow(longitud - {lon}D, 2),"
        f" 'cluster_id', {cluster_id}, 'centre_lat', {lat}D, 'centre_lon', {lon}D)"
        for cluster_id, (lat, lon) in enumerate(centres.tolist())
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _seed_centres(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ on the summary several times and return the centres with the lowest inertia."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < n_clusters:
            costs = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(_SEEDING_STEPS):
            member_weights = (
                np.eye(n_clusters)[squared_distances(centres).argmin(axis=1)].T
                * weights
            )
            cluster_weights = member_weights.sum(axis=1, keepdims=True)
            centres = np.divide(
                member_weights @ points,
                cluster_weights,
                out=centres,
                where=cluster_weights > 0,
            )
        return centres

    return min(
        (run_kmeans() for _ in range(_SEEDING_ATTEMPTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
