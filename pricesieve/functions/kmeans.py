"""Weighted k-means for a few thousand 2-D points."""

from __future__ import annotations

import numpy as np

_NUM_RESTARTS = 6
_MAX_ITERATIONS = 200


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the sorted centroids of the best of several seeded restarts. The points must be distinct."""
    if len(points) <= n_clusters:
        centroids = points
    else:
        runs = [
            _run_lloyd(
                points,
                weights,
                _init_kmeans_plus_plus(points, weights, n_clusters, seed),
            )
            for seed in range(_NUM_RESTARTS)
        ]
        centroids = min(
            runs, key=lambda run: weights @ _squared_distances(points, run).min(axis=0)
        )
    return centroids[np.lexsort(centroids.T[::-1])]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points[:, 0] - centroids[:, :1]) ** 2 + (
        points[:, 1] - centroids[:, 1:]
    ) ** 2


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Sample initial centroids with k-means++, in proportion to weighted squared distance from the nearest one."""
    rng = np.random.default_rng(seed)
    indices, sampling_weights = [], weights
    for _ in range(n_clusters):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=0
        )
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        distances = _squared_distances(points, centroids)
        labels = distances.argmin(axis=0)
        cluster_weights = np.bincount(labels, weights, len(centroids))
        if not cluster_weights.all():
            centroids[cluster_weights.argmin()] = points[distances.min(axis=0).argmax()]
            continue
        means = np.column_stack(
            [
                np.bincount(labels, weights * coords) / cluster_weights
                for coords in points.T
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids
