"""Exact nearest-centroid search with triangle-inequality pruning.

See Orchard, "A fast nearest-neighbor search algorithm", ICASSP 1991. If a vector is at distance d
from its current centroid, any centroid at least as close to it lies within 2d of that centroid.
Only a prefix of the current centroid's sorted neighbor list therefore needs to be checked.
"""

from typing import NamedTuple

import numpy as np


class NearestCentroids(NamedTuple):
    """The nearest centroid, squared distance and number of distance computations per vector."""

    cluster: np.ndarray
    distance: np.ndarray
    n_tried: np.ndarray


class OrchardIndex:
    """An index of integer centroids, each with a neighbor list sorted by squared distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        pairwise_distances = np.array(
            [_squared_distances(centroids, centroid) for centroid in centroids]
        )
        order = np.argsort(pairwise_distances, axis=1, kind="stable").astype(np.int32)
        self._most_central = int(pairwise_distances.sum(axis=1, dtype=float).argmin())
        # End each neighbor list with a sentinel whose distance is out of range for any vector.
        self._neighbors = np.pad(order, ((0, 0), (0, 1)))
        self._gaps = np.full(self._neighbors.shape, np.iinfo(np.int64).max)
        self._gaps[:, :-1] = np.take_along_axis(pairwise_distances, order, axis=1)

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for a batch of vectors, breaking ties by lowest index.

        Each vector scans the neighbor list of its current centroid and restarts on a better
        centroid's list as soon as it finds one. The scan stops only strictly beyond twice the
        current distance, because a centroid exactly at that bound may still tie.
        """
        best_centroid = np.full(len(vectors), self._most_central)
        best_distance = _squared_distances(vectors, self.centroids[self._most_central])
        cursor = np.zeros(len(vectors), np.intp)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, self._most_central] = True
        active = np.arange(len(vectors))
        while len(active):
            neighbors = self._neighbors[best_centroid[active], cursor[active]]
            cursor[active] += 1
            is_new = ~visited[active, neighbors]
            rows = active[is_new]
            candidates = neighbors[is_new]
            visited[rows, candidates] = True
            distance = _squared_distances(vectors[rows], self.centroids[candidates])
            is_better = (distance < best_distance[rows]) | (
                distance == best_distance[rows]
            ) & (candidates < best_centroid[rows])
            updated = rows[is_better]
            best_centroid[updated], best_distance[updated], cursor[updated] = (
                candidates[is_better],
                distance[is_better],
                0,
            )
            next_neighbor_distance = self._gaps[best_centroid[active], cursor[active]]
            active = active[next_neighbor_distance <= 4 * best_distance[active]]
        return NearestCentroids(best_centroid, best_distance, visited.sum(axis=1))


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)
