"""Cones of vectors that point the same way, and the scores that they rule out.

These NumPy steps run inside tasks, on the bounded blocks that :mod:`ratinglens.operators.dense` cuts.
"""

import math
from typing import NamedTuple

import numpy as np

from ratinglens.operators.kernels import best_in_rows, find_nearest_centroids

# Smaller cones spare more scores, but then cost more to visit than they save.
CONE_ITEMS = 256

_DIRECTION_PASSES = 5

# The pairs of a query and a cone whose bounds are held at once.
_BOUNDS_AT_ONCE = 4_000_000

# Covers the rounding of angles near 0.
_MARGIN = 1e-6


class Cones(NamedTuple):
    """For each cone: its unit axis, its longest vector's length, and its lowest cosine with the axis."""

    axes: np.ndarray
    longest: np.ndarray
    widest: np.ndarray

    @classmethod
    def around(cls, groups: list[np.ndarray]) -> "Cones":
        """The cone around the mean of each group of vectors."""
        axes = normalize_rows(np.array([group.mean(axis=0) for group in groups]))
        longest = [np.linalg.norm(group, axis=1).max() for group in groups]
        widest = [
            (normalize_rows(group) @ axis).min() for group, axis in zip(groups, axes)
        ]
        return cls(axes, np.array(longest), np.array(widest))

    def bounds(self, points: np.ndarray) -> np.ndarray:
        """For each point and cone, a dot product that no vector of the cone exceeds."""
        angles = np.arccos(np.clip(normalize_rows(points) @ self.axes.T, -1, 1))
        gaps = np.clip(angles - np.arccos(np.clip(self.widest, -1, 1)), 0, np.pi / 2)
        return (
            np.linalg.norm(points, axis=1, keepdims=True)
            * self.longest
            * (np.cos(gaps) + _MARGIN)
        )


def normalize_rows(points: np.ndarray) -> np.ndarray:
    """The rows at length 1. A row of zeros stays as it is."""
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)


def fit_spherical_kmeans(points: np.ndarray, n_directions: int) -> np.ndarray:
    """Spherical k-means, started from points that lie far apart."""
    points = normalize_rows(points)
    chosen = []
    closeness = np.full(len(points), -np.inf)
    for _ in range(n_directions):
        chosen.append(closeness.argmin())
        closeness = np.maximum(closeness, points @ points[chosen[-1]])
        closeness[chosen[-1]] = np.inf
    centres = points[chosen]
    for _ in range(_DIRECTION_PASSES):
        np.add.at(centres, find_nearest_centroids(points, centres), points)
        centres = normalize_rows(centres)
    return centres


def top_k_by_cones(
    queries: np.ndarray,
    items: np.ndarray,
    barred: tuple[np.ndarray, np.ndarray],
    to_beat: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Rows, columns, values and ranks of each query's ``k`` best unbarred items that reach its ``to_beat``.

    A query starts with the cone that points its way and keeps its best ``k`` from then on. It skips every
    cone whose bound is below the last of them. Ties go to the lower column.
    """
    nearest = find_nearest_centroids(
        items, fit_spherical_kmeans(items, math.ceil(len(items) / CONE_ITEMS))
    )
    members = [np.flatnonzero(nearest == cone) for cone in np.unique(nearest)]
    cones = Cones.around([items[held] for held in members])
    height = max(1, _BOUNDS_AT_ONCE // len(members))
    found = []
    for first in range(0, len(queries), height):
        some = slice(first, first + height)
        own = (barred[0] >= first) & (barred[0] < first + height)
        places = barred[0][own] - first, barred[1][own]
        rows, *results = _search_cones(
            queries[some], items, places, to_beat[some], k, nearest, members, cones
        )
        found.append((rows + first, *results))
    return tuple(map(np.concatenate, zip(*found)))


def _search_cones(
    queries: np.ndarray,
    items: np.ndarray,
    barred: tuple[np.ndarray, np.ndarray],
    to_beat: np.ndarray,
    k: int,
    nearest: np.ndarray,
    members: list[np.ndarray],
    cones: Cones,
) -> tuple[np.ndarray, ...]:
    """:func:`best_by_cones`, given each item's ``nearest`` direction and each cone's ``members``."""
    bounds = cones.bounds(queries)
    start = find_nearest_centroids(queries, cones.axes * cones.longest[:, None])
    barred_rows, barred_columns = barred
    barred_cones = nearest[barred_columns]
    columns = np.zeros((len(queries), k), np.int64)
    values = np.full((len(queries), k), -np.inf)

    def visit(cone: int, visitors: np.ndarray) -> None:
        visitors = visitors & (bounds[:, cone] >= np.maximum(values[:, -1], to_beat))
        rows = np.flatnonzero(visitors)
        held = members[cone]
        own = (barred_cones == nearest[held[0]]) & visitors[barred_rows]
        places = np.searchsorted(rows, barred_rows[own]), np.searchsorted(
            held, barred_columns[own]
        )
        asking, hits, scores, ranks = best_in_rows(
            queries[rows], items[held], *places, k
        )
        more_columns = np.zeros((len(rows), k), np.int64)
        more_values = np.full((len(rows), k), -np.inf)
        more_columns[asking, ranks - 1], more_values[asking, ranks - 1] = (
            held[hits],
            scores,
        )
        better = more_values[:, 0] >= values[rows, -1]
        rows = rows[better]
        both = np.hstack([columns[rows], more_columns[better]]), np.hstack(
            [values[rows], more_values[better]]
        )
        order = np.lexsort([both[0], -both[1]])[:, :k]
        columns[rows], values[rows] = (
            np.take_along_axis(side, order, axis=1) for side in both
        )

    for cone in range(len(members)):
        visit(cone, start == cone)
    for cone in range(len(members)):
        visit(cone, start != cone)
    rows, places = np.nonzero((values > -np.inf) & (values >= to_beat[:, None]))
    return rows, columns[rows, places], values[rows, places], places + 1
