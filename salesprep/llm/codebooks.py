"""Product quantization codebooks for an inverted multi-index. Each cell is a centroid pair."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of L2-normalized vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, centroids: int) -> Self:
        """Run k-means independently on each half of the vectors."""
        return cls(
            *(
                _kmeans(subvectors, centroids)
                for subvectors in _split_subvectors(vectors)
            )
        )

    @property
    def dimension(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ID, determined by the nearest centroid to each subvector."""
        first_dists, second_dists = self._distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs by ascending total distance, keeping only the frontier in a heap."""
        first_dists, second_dists = (
            distances[0] for distances in self._distances(vector[None])
        )
        rows = np.argsort(first_dists, stable=True)
        columns = np.argsort(second_dists, stable=True)
        row_dists = first_dists[rows].tolist()
        col_dists = second_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _squared_distances,
                _split_subvectors(vectors),
                (self.first, self.second),
            )
        )


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / lengths(vectors)[:, None], 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_clusters
    ]
    for _ in range(KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
