"""Voronoi cells and distance bounds for pruning nearest-neighbour searches."""

from dataclasses import dataclass

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between ``left`` (rows) and ``right`` (columns)."""
    squared_dists = np.zeros((len(left), len(right)))
    for left_coords, right_coords in zip(left.T, right.T, strict=True):
        squared_dists += np.square(np.subtract.outer(left_coords, right_coords))
    return np.sqrt(squared_dists)


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition in which each cell's points lie within ``radius`` of its pivot."""

    pivots: np.ndarray
    radius: np.ndarray

    def least_distances(self, points: np.ndarray, cell_id: int) -> np.ndarray:
        """Return lower bounds on the distance from points in ``cell_id`` to each cell's members.

        A member lies both within its cell's radius and beyond the hyperplane bisecting its pivot
        and the pivot of ``cell_id``.
        """
        pivot_dists = pairwise_distances(points, self.pivots)
        spacing = pairwise_distances(self.pivots[[cell_id]], self.pivots)
        sq_diff = np.square(pivot_dists) - np.square(pivot_dists[:, [cell_id]])
        plane_dists = np.divide(
            sq_diff, 2 * spacing, out=np.zeros_like(sq_diff), where=spacing > 0
        )
        return np.maximum(plane_dists, pivot_dists - self.radius)
