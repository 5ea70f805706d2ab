"""The inverted multi-index of Babenko and Lempitsky (2012).

Each half of a vector is quantised with its own codebook, and the two codes identify its cell. A query's
squared distance to a cell is the sum of its squared distances to the two centroids, so a heap can lazily
enumerate cells by increasing distance without evaluating those that the search never reaches.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_KMEANS_ITERATIONS = 10
_ROWS_PER_BLOCK = 4096


class Codebooks(NamedTuple):
    """Centroids for the two halves of a vector. Cell ``i * size + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Self:
        """Run k-means on each half of the sample vectors. The rows must be in random order."""
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _find_nearest_centroids, np.array_split(vectors, 2, axis=1), self
        )
        return first_codes * self.size + second_codes

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by increasing distance from the query, using the multi-sequence algorithm.

        Each pair of ranks is pushed onto the heap when its predecessor is popped.
        """
        subvectors = np.array_split(query, 2)
        distances = [
            ((codebook - subvec) ** 2).sum(axis=1)
            for codebook, subvec in zip(self, subvectors, strict=True)
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        size = self.size
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * size + columns[j]
            if j + 1 < size:
                heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < size:
                heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    # Initialise from distinct points so that a heavily duplicated vector does not seed many centroids.
    distinct_idx = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[np.resize(distinct_idx, n_centroids)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=n_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    blocks = np.array_split(points, len(points) // _ROWS_PER_BLOCK + 1)
    return np.concatenate(
        [(squared_norms - 2 * block @ centroids.T).argmin(axis=1) for block in blocks]
    )
