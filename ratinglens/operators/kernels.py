"""NumPy kernels that run inside Spark tasks on bounded-size blocks of data.

This module has no imports from the rest of the package and is pickled by value, so the package
does not need to be installed on executors.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are compared to six decimal places.
DISTANCE_SCALE = 1_000_000

# Target number of products held in memory at once.
_CHUNK_SIZE = 65_536

# Number of rows ranked at once; small enough to fit in the CPU cache.
_STRIPE_SIZE = 32

# Approximate density above which dense matrix operations are faster than sparse ones.
_DENSE_FRACTION = 1 / 16


class SparseVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format. ``ids`` is sorted ascending and ``row`` indexes into it."""

    ids: np.ndarray
    row: np.ndarray
    feature: np.ndarray
    weight: np.ndarray


class DotProducts(NamedTuple):
    """Dot products: a dense matrix if ``places`` is None, otherwise the values at those flat indices."""

    values: np.ndarray
    places: np.ndarray | None


def cells_of(
    item_ids: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> SparseVectors:
    """Build one sparse vector per item from (item, feature, weight) entries."""
    return SparseVectors(*np.unique(item_ids, return_inverse=True), features, weights)


def factorize(values: pa.Array) -> np.ndarray:
    """Encode a column as zero-based integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers, using a much faster plain sort when key and index fit in one int64."""
    index_bits = len(keys).bit_length()
    keys = keys.astype(np.int64)
    if (
        max(-int(keys.min(initial=0)), int(keys.max(initial=0))).bit_length()
        + index_bits
        > 63
    ):
        return np.argsort(keys, kind="stable")
    keys <<= index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    keys &= (1 << index_bits) - 1
    return keys


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_first)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_groups(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over ``(key, values)`` groups in ascending key order, preserving order within each group."""
    order = stable_argsort(keys)
    run_starts = find_run_starts(keys[order])
    return zip(
        keys[order[run_starts]].tolist(), np.split(values[order], run_starts[1:])
    )


def sum_by_keys(columns: Sequence[np.ndarray], n_keys: int) -> list[np.ndarray]:
    """Group by the first ``n_keys`` columns and sum the rest, returning groups in ascending key order."""
    order = np.arange(len(columns[0]))
    for key in reversed(columns[:n_keys]):
        order = order[stable_argsort(key[order])]
    run_starts = find_run_starts(*(key[order] for key in columns[:n_keys]))
    sums = [np.add.reduceat(column[order], run_starts) for column in columns[n_keys:]]
    return [key[order[run_starts]] for key in columns[:n_keys]] + sums


def iter_row_products(
    left: SparseVectors, right: SparseVectors
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield rows, columns, dot products and shared feature counts of overlapping vectors, in chunks of whole rows."""
    order = stable_argsort(right.feature)
    width = len(right.ids)
    columns = right.row[order]
    weights = right.weight[order]
    sizes = np.bincount(right.feature, minlength=left.feature.max() + 1)
    starts = np.cumsum(sizes) - sizes
    row_costs = np.bincount(left.row, sizes[left.feature])
    order = stable_argsort(left.row)
    for _, chunk in iter_groups(
        (np.cumsum(row_costs) // _CHUNK_SIZE)[left.row[order]], order
    ):
        fanout = sizes[left.feature[chunk]]
        first_row = np.int64(left.row[chunk[0]])
        right_idx = concat_ranges(starts[left.feature[chunk]], fanout)
        rows = np.repeat(left.row[chunk] - first_row, fanout)
        cols = columns[right_idx]
        pair_order = stable_argsort(rows * width + cols)
        cols = cols[pair_order]
        products = (np.repeat(left.weight[chunk], fanout) * weights[right_idx])[
            pair_order
        ]
        offsets = find_run_starts(rows, cols)
        yield rows[offsets] + first_row, cols[offsets], np.add.reduceat(
            products, offsets
        ), np.diff(offsets, append=len(rows))


def top_k_sparse(rows: np.ndarray, cosines: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest rounded distances per row.

    ``rows`` must be sorted ascending. Ties are broken by input order.
    """
    run_starts = find_run_starts(rows)
    order = stable_argsort(rows * (DISTANCE_SCALE + 2) + _quantise_distances(cosines))
    return order[
        concat_ranges(run_starts, np.minimum(np.diff(run_starts, append=len(rows)), k))
    ]


def multiply_sparse(
    left: SparseVectors, right: SparseVectors, full: bool = False
) -> DotProducts:
    """Compute pairwise dot products between two sets of sparse vectors. Cost scales with their feature overlap."""
    height, width = len(left.ids), len(right.ids)
    n_features = max(left.feature.max(), right.feature.max()) + 1
    feature_costs = np.bincount(left.feature, minlength=n_features) * np.bincount(
        right.feature, minlength=n_features
    )
    dense_threshold = height * width * _DENSE_FRACTION
    if not full and feature_costs.sum() < dense_threshold:
        flat_idx, products = map(
            np.concatenate, zip(*_iter_product_chunks(left, right, feature_costs > 0))
        )
        flat_idx, group_ids = np.unique(flat_idx, return_inverse=True)
        return DotProducts(np.bincount(group_ids, products), flat_idx)
    is_dense = feature_costs > dense_threshold
    sums = np.zeros((height, width))
    for features in np.array_split(
        np.flatnonzero(is_dense),
        is_dense.sum() * (height + width) // (64 * _CHUNK_SIZE) + 1,
    ):
        if len(features):
            sums += (
                _to_dense(left, features, n_features)
                @ _to_dense(right, features, n_features).T
            )
    for flat_idx, products in _iter_product_chunks(left, right, ~is_dense):
        np.add.at(sums.ravel(), flat_idx, products)
    return DotProducts(sums, None)


def find_nonzero(
    products: DotProducts, width: int, min_value: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of non-zero dot products that are at least ``min_value``."""
    if products.places is None:
        return np.nonzero(
            products.values >= min_value if min_value else products.values
        )
    return np.divmod(
        products.places[products.values >= min_value] if min_value else products.places,
        width,
    )


def get_values_at(
    products: DotProducts, width: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Look up dot products by row and column. The indices must be among those from :func:`find_nonzero`."""
    if products.places is None:
        return products.values[rows, columns]
    return products.values[np.searchsorted(products.places, rows * width + columns)]


def top_k_dense(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinates of the ``k`` smallest rounded distances per row, breaking ties by lowest column."""
    height, width = cosines.shape
    k = min(k, width)
    top_keys = np.empty((height, k), np.int64)
    for start in range(0, height, _STRIPE_SIZE):
        keys = _quantise_distances(cosines[start : start + _STRIPE_SIZE])
        keys *= width
        keys += np.arange(width, dtype=np.float64)
        keys.partition(k - 1, axis=1)
        top_keys[start : start + _STRIPE_SIZE] = keys[:, :k]
    return np.repeat(np.arange(height), k), top_keys.ravel() % width


def nearest(
    cosines: DotProducts, width: int, k: int, axis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinates of the top ``k`` non-zero cosine similarities per row (axis 0) or column (axis 1)."""
    if cosines.places is None:
        rows, columns = (
            top_k_dense(cosines.values.T, k)[::-1]
            if axis
            else top_k_dense(cosines.values, k)
        )
        selected = cosines.values[rows, columns] > 0
        return rows[selected], columns[selected]
    rows, columns = find_nonzero(cosines, width)
    group_ids = columns if axis else rows
    order = np.argsort(
        group_ids * (DISTANCE_SCALE + 2) + _quantise_distances(cosines.values),
        kind="stable",
    )
    selected = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) < k
    ]
    return rows[selected], columns[selected]


def best_in_rows(
    left: np.ndarray,
    right: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return rows, columns, values and ranks of the top ``k`` non-excluded entries per row of ``left @ right.T``."""
    k = min(k, len(right))
    batch_size = max(1, 2 * _CHUNK_SIZE // len(right))
    columns = np.empty((len(left), k), np.int64)
    values = np.empty((len(left), k))
    excluded_idx = np.sort(excluded_rows * len(right) + excluded_columns)
    buffer = np.empty((batch_size, len(right)))
    right_t = right.T.copy()
    for start in range(0, len(left), batch_size):
        stop = min(start + batch_size, len(left))
        scores = np.matmul(left[start:stop], right_t, out=buffer[: stop - start])
        rows = np.arange(stop - start)
        lo, hi = np.searchsorted(excluded_idx, [start * len(right), stop * len(right)])
        scores.flat[excluded_idx[lo:hi] - start * len(right)] = -np.inf
        for rank in range(k):
            best_columns = columns[start:stop, rank] = scores.argmax(axis=1)
            values[start:stop, rank] = scores[rows, best_columns]
            scores[rows, best_columns] = -np.inf
    rows, ranks = np.nonzero(values > -np.inf)
    return rows, columns[rows, ranks], values[rows, ranks], ranks + 1


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the centroid with the highest dot product for each point."""
    batches = np.array_split(
        points, len(points) * len(centroids) // (16 * _CHUNK_SIZE) + 1
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def label_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node ID in each node's connected component."""
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _quantise_distances(cosines: np.ndarray) -> np.ndarray:
    """Return rounded cosine distances in millionths. Zero similarity ranks after any positive similarity."""
    distances = np.subtract(1.0, cosines, order="C")
    distances *= DISTANCE_SCALE
    distances += 0.5
    np.floor(distances, out=distances)
    distances += cosines == 0
    return distances


def _to_dense(
    vectors: SparseVectors, features: np.ndarray, n_features: int
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix restricted to the given features."""
    column_idx = np.full(n_features, -1)
    column_idx[features] = np.arange(len(features))
    mask = column_idx[vectors.feature] >= 0
    matrix = np.zeros((len(vectors.ids), len(features)))
    matrix[vectors.row[mask], column_idx[vectors.feature[mask]]] = vectors.weight[mask]
    return matrix


def _iter_product_chunks(
    left: SparseVectors, right: SparseVectors, feature_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of flat indices and weight products for the features selected by ``feature_mask``."""
    feature_order = np.argsort(right.feature)
    columns = right.row[feature_order]
    weights = right.weight[feature_order]
    sizes = np.bincount(right.feature, minlength=len(feature_mask))
    starts = np.cumsum(sizes) - sizes
    left_idx = np.flatnonzero(feature_mask[left.feature])
    cumulative_costs = np.cumsum(sizes[left.feature[left_idx]])
    for chunk in np.split(
        left_idx, np.flatnonzero(np.diff(cumulative_costs // _CHUNK_SIZE)) + 1
    ):
        fanout = sizes[left.feature[chunk]]
        right_idx = concat_ranges(starts[left.feature[chunk]], fanout)
        flat_idx = (
            np.repeat(left.row[chunk] * len(right.ids), fanout) + columns[right_idx]
        )
        yield flat_idx, np.repeat(left.weight[chunk], fanout) * weights[right_idx]
