"""In-memory clustering of a bounded set of points within a task. Deterministic for a given input order."""

from __future__ import annotations

import numpy as np

from civicstats.functions.scoring import split_into_batches

KMEANS_ITERATIONS = 12


def nearest(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest anchor."""
    half_sq_norms = (anchors**2).sum(axis=1) / 2
    labels = [
        (half_sq_norms - batch @ anchors.T).argmin(axis=1)
        for batch in split_into_batches(points, len(anchors))
    ]
    return np.concatenate(labels).astype(np.int32)


def group_sums(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the points in each of ``k`` clusters."""
    return np.stack([np.bincount(labels, column, k) for column in points.T], axis=1)


def group_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each non-empty cluster."""
    sizes = np.bincount(labels)
    return group_sums(points, labels, len(sizes))[sizes > 0] / sizes[sizes > 0, None]


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` centroids with Lloyd's algorithm, initialised from the first distinct points."""
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:k]]
    for _ in range(KMEANS_ITERATIONS):
        centroids = group_means(points, nearest(points, centroids))
    return centroids


def balanced_groups(points: np.ndarray, min_size: int, max_size: int) -> np.ndarray:
    """Return each point's label in a size-constrained clustering. ``max_size`` must be at least ``2 * min_size``.

    Clusters are bisected until they fit ``max_size``, then points are reassigned to the nearest centroid where the
    size bounds allow. Fewer than ``min_size`` points form a single cluster.
    """
    labels = np.zeros(len(points), np.int32)
    pending = [np.arange(len(points))]
    next_label = 0
    while pending:
        if len(members := pending.pop()) > max_size:
            pending += [
                members[half]
                for half in _bisect_cluster(
                    points[members], max(min_size, len(members) // 8)
                )
            ]
        else:
            labels[members], next_label = next_label, next_label + 1
    for _ in range(KMEANS_ITERATIONS):
        sizes = np.bincount(labels)
        means = group_means(points, labels)
        new_labels = nearest(points, means)
        gains = np.linalg.norm(points - means[labels], axis=1) - np.linalg.norm(
            points - means[new_labels], axis=1
        )
        previous_labels = labels.copy()
        for point in np.argsort(-gains, kind="stable")[: np.sum(gains > 0)]:
            if sizes[labels[point]] > min_size and sizes[new_labels[point]] < max_size:
                sizes[labels[point]] -= 1
                sizes[new_labels[point]] += 1
                labels[point] = new_labels[point]
        if np.array_equal(previous_labels, labels):
            break
    return labels


def _bisect_cluster(points: np.ndarray, min_size: int) -> list[np.ndarray]:
    """Split the point indices with 2-means, shifting the boundary so both clusters have at least ``min_size``."""
    points = points - points.mean(axis=0)
    axis = points[(points**2).sum(axis=1).argmax()]
    threshold = 0.0
    for _ in range(KMEANS_ITERATIONS):
        projections = points @ axis
        halves = np.split(
            projections.argsort(kind="stable"),
            [np.sum(projections < threshold).clip(min_size, len(points) - min_size)],
        )
        low, high = (points[half].mean(axis=0) for half in halves)
        axis = high - low
        threshold = (high - low) @ (high + low) / 2
    return halves
