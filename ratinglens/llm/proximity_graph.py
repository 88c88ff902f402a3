"""NumPy routines for the embedding index. Each runs inside a Spark task on a bounded chunk of data.

Points are unit-length row vectors, so a larger dot product means a smaller distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KMEANS_ITERATIONS = 4

# Batch sizes: queries per search, nodes expanded per step, and vector elements per gather.
_QUERY_BATCH_SIZE = 128
_EXPANSION_BATCH_SIZE = 8_192
_GATHER_BATCH_SIZE = 262_144


class Graph(NamedTuple):
    """Adjacency lists in CSR format: the neighbours of node ``n`` are ``targets[starts[n] : starts[n + 1]]``."""

    starts: np.ndarray
    targets: np.ndarray

    @classmethod
    def undirected(
        cls, n_nodes: int, sources: np.ndarray, targets: np.ndarray
    ) -> "Graph":
        """Build a graph with every edge in both directions, so nodes without incoming edges stay reachable."""
        edges = _sorted_unique(
            np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        return cls(
            np.searchsorted(edges, np.arange(n_nodes + 1) * n_nodes), edges % n_nodes
        )

    def neighbours(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the degree of each node and the concatenated neighbour lists."""
        degrees = self.starts[nodes + 1] - self.starts[nodes]
        return (
            degrees,
            self.targets[
                np.repeat(self.starts[nodes + 1] - degrees.cumsum(), degrees)
                + np.arange(degrees.sum())
            ],
        )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision, avoiding overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product for each pair of row indices."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(_GATHER_BATCH_SIZE // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products


def fit_cluster_centres(
    points: np.ndarray, max_clusters: int, threshold: float
) -> np.ndarray:
    """Fit cluster centres with spherical k-means.

    The initial centres are the first points with pairwise similarity below ``threshold``, so a group of
    near duplicates gets a single centre.
    """
    seed_indices = []
    unassigned = np.ones(len(points), bool)
    while len(seed_indices) < max_clusters and unassigned.any():
        seed_indices.append(unassigned.argmax())
        unassigned &= points @ points[seed_indices[-1]] < threshold
        unassigned[seed_indices[-1]] = False
    centres = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centres * 1e-3
        np.add.at(sums, (points @ centres.T).argmax(axis=1), points)
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def assign_clusters(
    points: np.ndarray, centres: np.ndarray, overlap: int, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point with those of its ``overlap`` nearest clusters whose boundary is within distance ``reach``."""
    similarities = points @ centres.T
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :overlap]
    top_similarities = np.take_along_axis(similarities, nearest, axis=1)
    centre_distances = np.sqrt(
        np.maximum(2 - 2 * (centres @ centres.T)[nearest[:, :1], nearest], 0)
    )
    rows, ranks = np.nonzero(
        top_similarities[:, :1] - top_similarities <= reach * centre_distances
    )
    return rows, nearest[rows, ranks]


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest total squared distance to all others."""
    return int((points @ points.sum(axis=0)).argmax())


def robust_prune(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbours per point, padded with -1.

    Candidates are a point's nearest neighbours plus a random sample for long-range edges. Each step selects
    the closest remaining candidate and prunes every candidate ``alpha`` times closer to it than to the point.
    """
    n, indices = len(points), np.arange(len(points))
    distances = np.maximum(2 - 2 * points @ points.T, 0)
    nearest = np.argpartition(distances, min(2 * degree, n - 1), axis=1)[
        :, : 2 * degree + 1
    ]
    candidates = np.hstack(
        [nearest, np.random.default_rng(n).integers(n, size=(n, degree))]
    )
    candidates = np.take_along_axis(
        candidates, distances[indices[:, None], candidates].argsort(axis=1), axis=1
    )
    candidate_distances = distances[indices[:, None], candidates]
    active = candidates != indices[:, None]
    neighbours = np.empty((n, degree), np.int64)
    for slot in range(degree):
        selected = candidates[indices, active.argmax(axis=1)]
        neighbours[:, slot] = np.where(active.any(axis=1), selected, -1)
        active &= (
            alpha**2 * distances[selected[:, None], candidates] > candidate_distances
        ) & (candidates != selected[:, None])
    return neighbours


def range_search(
    points: np.ndarray,
    graph: Graph,
    medoids: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
    beam_width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, point) index pairs with a dot product of at least ``min_similarity``, per batch of queries.

    The beam search starts at the medoids and greedily expands the ``beam_width`` best out-of-range nodes
    visited. Each in-range node widens the beam by one, so a large result set never ends the search early.
    """
    points, n = points.astype(np.float32), len(points)
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[offset : offset + _QUERY_BATCH_SIZE].astype(np.float32)
        # Encode each (query, node) pair as the single integer query * n + node.
        candidates = (np.arange(len(batch))[:, None] * n + medoids).ravel()
        visited = np.zeros(len(batch) * n, bool)
        n_visited = np.zeros(len(batch), np.int64)
        beam_scores = np.full((len(batch), beam_width), -np.inf)
        results, frontier = [], candidates[:0]
        while len(candidates) or len(frontier):
            candidates = _sorted_unique(candidates[~visited[candidates]])
            query_indices = candidates // n
            visited[candidates] = True
            n_visited += np.bincount(query_indices, minlength=len(batch))
            similarities = paired_dot_products(
                batch, query_indices, points, candidates % n
            )
            out_of_range = similarities < min_similarity
            results.append(candidates[~out_of_range])
            beam_scores = _merge_top_k_per_row(
                beam_scores, query_indices[out_of_range], similarities[out_of_range]
            )
            frontier = np.concatenate(
                [
                    frontier,
                    candidates[similarities >= beam_scores.min(axis=1)[query_indices]],
                ]
            )
            frontier = frontier[n_visited[frontier // n] < n]
            # Sample the frontier at a fixed stride so that every query makes progress.
            stride = len(frontier) // _EXPANSION_BATCH_SIZE + 1
            expanded = frontier[::stride]
            frontier = np.delete(frontier, np.s_[::stride])
            degrees, neighbours = graph.neighbours(expanded % n)
            candidates = np.repeat(expanded - expanded % n, degrees) + neighbours
        hits = np.concatenate(results)
        yield offset + hits // n, hits % n


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _merge_top_k_per_row(
    top_k: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Merge new values into each row's top k. The values must be sorted by row index."""
    columns = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(top_k)))[rows]
    padded = np.full((len(top_k), columns.max(initial=0) + 1), -np.inf)
    padded[rows, columns] = values
    return np.partition(np.hstack([padded, top_k]), padded.shape[1], axis=1)[
        :, padded.shape[1] :
    ]
