"""Exact nearest-neighbour search over integer points using a vantage-point tree (Yianilos, 1993).

Results never depend on floating-point rounding. Arrays use int64 when all squared distances fit in it,
and Python integers otherwise.
"""

import math
from dataclasses import dataclass

import numpy as np

NONE = -1


@dataclass(frozen=True)
class VantageTree:
    """An array-backed vantage-point tree rooted at node 0.

    ``members`` holds the points of a leaf, or the vantage point of an internal node. An internal node's
    ``children`` hold the nearer and farther halves of its remaining points. ``shells`` holds each child's
    minimum and maximum distance from the vantage point, rounded down.
    """

    points: np.ndarray
    members: np.ndarray
    children: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = 2) -> "VantageTree":
        points = points.astype(np.int64 if is_overflow_safe(points).all() else object)
        members = np.full((len(points), leaf_size), NONE)
        children = np.full((len(points), 2), NONE)
        shells = np.zeros((len(points), 2, 2), points.dtype)
        subsets = [np.arange(len(points))] if len(points) else []
        for node, subset in enumerate(subsets):
            if len(subset) <= leaf_size:
                members[node, : len(subset)] = subset
                continue
            # Use an outlying point as the vantage point, since it gives the widest spread of distances.
            farthest = _squared_distances(points[subset], points[subset[0]]).argmax()
            members[node, 0], others = subset[farthest], np.delete(subset, farthest)
            radii = _integer_sqrt(
                _squared_distances(points[others], points[subset[farthest]])
            )
            for side, half in enumerate(
                np.array_split(np.argsort(radii, kind="stable"), min(2, len(others)))
            ):
                children[node, side], shells[node, side] = (
                    len(subsets),
                    radii[half[[0, -1]]],
                )
                subsets.append(others[half])
        return cls(
            points, *(array[: len(subsets)] for array in (members, children, shells))
        )

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest point, breaking ties by lowest index.

        This is a best-first search, vectorized across queries. Each query expands the frontier node with the
        smallest lower bound, and stops when that bound exceeds its best distance. A node whose bound equals
        the best distance is still expanded, since it may contain a tied point with a lower index.
        """
        dtype = np.result_type(queries, self.points)
        infinity = np.iinfo(np.int64).max if dtype == np.int64 else math.inf
        best_ids = np.full(len(queries), NONE)
        best_sq_dists = np.full(len(queries), infinity, dtype)

        def update_best(rows: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
            sq_dists = _squared_distances(queries[rows], self.points[point_ids])
            better = (sq_dists < best_sq_dists[rows]) | (
                sq_dists == best_sq_dists[rows]
            ) & (point_ids < best_ids[rows])
            best_ids[rows[better]], best_sq_dists[rows[better]] = (
                point_ids[better],
                sq_dists[better],
            )
            return sq_dists

        rows = np.arange(len(queries))
        frontier = np.zeros((len(rows), 1), np.int32)
        bounds = np.zeros((len(rows), 1), dtype)
        while len(rows):
            min_idx = (np.arange(len(rows)), bounds.argmin(axis=1))
            nodes = frontier[min_idx]
            vantage_dists = _integer_sqrt(update_best(rows, self.members[nodes, 0]))[
                :, None
            ]
            for point_ids in self.members[nodes, 1:].T:
                update_best(rows[point_ids != NONE], point_ids[point_ids != NONE])

            # Lower bounds from the triangle inequality, minus one because the square roots were rounded down.
            shells = self.shells[nodes]
            children = self.children[nodes]
            child_bounds = (
                np.maximum(
                    vantage_dists - shells[..., 1], shells[..., 0] - vantage_dists
                )
                - 1
            )
            child_bounds = np.where(
                children == NONE,
                infinity,
                np.maximum(child_bounds, bounds[min_idx][:, None]),
            )
            frontier[min_idx], bounds[min_idx] = children[:, 0], child_bounds[:, 0]
            frontier = np.hstack((frontier, children[:, 1:]))
            bounds = np.hstack((bounds, child_bounds[:, 1:]))

            in_range = bounds <= _integer_sqrt(best_sq_dists[rows])[:, None]
            row_mask = in_range.any(axis=1)
            col_mask = in_range.any(axis=0)
            rows, frontier, bounds = (
                rows[row_mask],
                frontier[row_mask][:, col_mask],
                bounds[row_mask][:, col_mask],
            )
        return best_ids, best_sq_dists


def is_overflow_safe(points: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose coordinates are small enough for pairwise squared distances to fit in 62 bits."""
    return np.abs(points).max(axis=1) <= math.isqrt(2**60 // points.shape[1])


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return (diffs * diffs).sum(axis=1)


def _integer_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the exact floor of each square root."""
    if squares.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(squares)
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares) + ((roots + 1) * (roots + 1) <= squares)
