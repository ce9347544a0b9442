"""Partition vectors into roughly equal-sized regions by cosine similarity.

Bisecting k-means splits a sample into small cells, ordered so that similar cells are adjacent.
Consecutive cells form a region. Each vector is assigned to the region of its nearest cell, and a
query probes the regions in order of their nearest cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CELLS_PER_REGION = 16
_KMEANS_ITERATIONS = 5
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Regions:
    """Unit-length cell centroids (`centres`), grouped by region. Region `r` starts at index `firsts[r]`."""

    centres: np.ndarray
    firsts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> Regions:
        """Fit at most `count` regions to the distribution of the vectors in `sample`."""
        points = normalize_vectors(sample)
        cells = list(
            _split_into_cells(
                points, max(len(points) // (count * _CELLS_PER_REGION), 1)
            )
        )
        centroids = normalize_vectors(np.array([cell.sum(axis=0) for cell in cells]))
        for _ in range(_KMEANS_ITERATIONS):
            assignments = np.concatenate(
                [
                    scores.argmax(axis=1)
                    for scores in _iter_similarities(points, centroids)
                ]
            )
            np.add.at(centroids, assignments, points)
            centroids = normalize_vectors(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids, sizes = centroids[sizes > 0], sizes[sizes > 0]
        region_ids = (np.cumsum(sizes) - sizes / 2) * count // len(points)
        return cls(centroids, np.flatnonzero(np.diff(region_ids, prepend=-1)))

    def closest(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """Return the indices of each vector's `count` nearest regions (all by default), nearest first."""
        score_batches = _iter_similarities(normalize_vectors(vectors), self.centres)
        region_scores = (
            np.maximum.reduceat(scores, self.firsts, axis=1) for scores in score_batches
        )
        return np.vstack(
            [
                np.argsort(-scores, axis=1, kind="stable")[:, :count].copy()
                for scores in region_scores
            ]
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row as float32, avoiding overflow and underflow. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _iter_similarities(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        points[start : start + _ROWS_PER_BATCH] @ centroids.T
        for start in range(0, len(points), _ROWS_PER_BATCH)
    )


def _split_into_cells(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield cells of at most `size` points, ordered so that similar cells are adjacent."""
    stack = [points]
    while stack:
        cell = stack.pop()
        if len(cell) <= size:
            yield cell
        else:
            stack += _bisect_points(cell)


def _bisect_points(points: np.ndarray) -> list[np.ndarray]:
    """Split the points into two non-empty clusters using 2-means."""
    is_left = np.arange(len(points)) % 2 == 0
    for _ in range(_KMEANS_ITERATIONS):
        left_centroid = points[is_left].mean(axis=0)
        right_centroid = points[~is_left].mean(axis=0)
        closer_to_left = (points - (left_centroid + right_centroid) / 2) @ (
            left_centroid - right_centroid
        ) > 0
        if closer_to_left.all() or not closer_to_left.any():
            break
        is_left = closer_to_left
    return [points[is_left], points[~is_left]]
