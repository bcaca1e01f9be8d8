"""Assign unit vectors to clusters using multi-level residual k-means (residual quantisation).

Each level clusters the residuals of the previous one. A cluster is a combination of one centroid per
level, so a few hundred centroids define millions of clusters and the model stays small at any scale.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_CENTRES = 256
ITERATIONS = 12
DISTANCES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Clusters:
    levels: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, clusters: int) -> "Clusters":
        """Fit at least ``clusters`` clusters, given enough rows. ``sample`` must be in random order."""
        num_levels = max(1, math.ceil(math.log(clusters, MAX_CENTRES)))
        levels = []
        for _ in range(num_levels):
            centroids = sample[: math.ceil(clusters ** (1 / num_levels))].copy()
            for _ in range(ITERATIONS):
                labels = _squared_distances(sample, centroids).argmin(axis=1)
                for label in np.unique(labels):
                    centroids[label] = sample[labels == label].mean(axis=0)
            levels.append(centroids)
            sample = np.roll(sample - centroids[labels], -len(centroids), axis=0)
        return cls(levels)

    def __len__(self) -> int:
        return math.prod(map(len, self.levels))

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return each point's ``count`` nearest clusters, nearest first, using beam search over the levels.

        For the search, points are truncated or zero-padded to match the centroids' dimensions.
        """
        dimensions = self.levels[0].shape[1]
        points = np.pad(
            points[:, :dimensions], ((0, 0), (0, max(0, dimensions - points.shape[1])))
        )
        batch_size = max(1, DISTANCES_AT_ONCE // (count * max(MAX_CENTRES, dimensions)))
        return np.vstack(
            [
                self._descend(points[start : start + batch_size], count)
                for start in range(0, len(points), batch_size)
            ]
        )

    def _descend(self, points: np.ndarray, count: int) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        residuals = points[:, None]
        paths = np.zeros((len(points), 1), np.int64)
        for centroids in self.levels:
            distances = _squared_distances(residuals, centroids).reshape(
                len(points), -1
            )
            parents, labels = np.divmod(
                np.argsort(distances, axis=1)[:, :count], len(centroids)
            )
            residuals = residuals[rows, parents] - centroids[labels]
            paths = paths[rows, parents] * len(centroids) + labels
        return paths


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
