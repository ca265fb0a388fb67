"""Cluster a bounded sample of texts by shared vocabulary using spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from operator import itemgetter

import numpy as np

from gemtally.llm.linear import SparseRows

_RESTARTS = 8
_MAX_ITERATIONS = 30
# Rows within this cosine distance are treated as having the same direction.
_COSINE_TOLERANCE = 1e-9


def cluster_themes(
    term_matrix: SparseRows, num_features: int, max_clusters: int
) -> np.ndarray:
    """Assign each row of a binary matrix to one of at most ``max_clusters`` clusters.

    The largest cluster has label 0, and empty rows get -1. Identical rows share a cluster, so an input with few
    distinct rows yields fewer clusters. The result is deterministic.
    """
    lengths = np.diff(term_matrix.offsets)
    labels = np.full(len(lengths), -1)
    non_empty = lengths > 0
    if max_clusters and non_empty.any():
        rows = term_matrix._replace(
            values=np.repeat(lengths[non_empty] ** -0.5, lengths[non_empty])
        ).take(non_empty)
        initializations = (
            _init_centroids(
                rows, num_features, max_clusters, np.random.default_rng(seed)
            )
            for seed in range(_RESTARTS)
        )
        _, assignments = max(
            (_run_spherical_kmeans(rows, centroids) for centroids in initializations),
            key=itemgetter(0),
        )
        labels[non_empty] = np.argsort(
            np.argsort(-np.bincount(assignments), kind="stable")
        )[assignments]
    return labels


def _init_centroids(
    rows: SparseRows, num_features: int, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Choose initial centroids with k-means++, weighting each row by its cosine distance to the nearest one so far."""
    centroids = []
    distances = np.ones(len(rows.offsets) - 1)
    while len(centroids) < max_clusters and distances.max() > _COSINE_TOLERANCE:
        centroids.append(
            _compute_unit_centroid(
                rows.take(rng.choice(len(distances), 1, p=distances / distances.sum())),
                num_features,
            )
        )
        distances = np.clip(1 - rows.dot(centroids[-1]), 0, distances)
    return centroids


def _run_spherical_kmeans(
    rows: SparseRows, centroids: list[np.ndarray]
) -> tuple[float, np.ndarray]:
    """Iterate until convergence or ``_MAX_ITERATIONS``, and return the total cosine similarity and the assignments."""
    assignments = None
    for _ in range(_MAX_ITERATIONS):
        similarities = np.stack([rows.dot(centroid) for centroid in centroids])
        previous_assignments, assignments = assignments, similarities.argmax(axis=0)
        if np.array_equal(previous_assignments, assignments):
            break
        centroids = [
            _compute_unit_centroid(rows.take(assignments == cluster), len(centroids[0]))
            for cluster in np.unique(assignments)
        ]
    return similarities.max(axis=0).sum(), assignments


def _compute_unit_centroid(rows: SparseRows, num_features: int) -> np.ndarray:
    sums = np.bincount(rows.columns, rows.values, num_features)
    return sums / np.sqrt(np.sum(sums**2))
