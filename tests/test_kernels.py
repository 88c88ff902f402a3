"""The arithmetic inside tasks, against plain matrix operations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglens.operators import kernels

SEEDS = st.integers(0, 2**32)
hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def make_unit_vectors(random, height, width, density):
    matrix = random.integers(1, 4, (height, width)) * (
        random.random((height, width)) < density
    )
    matrix[np.arange(height), random.integers(0, width, height)] = 1
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cells(matrix):
    rows, features = np.nonzero(matrix)
    return kernels.cells_of(rows, features, matrix[rows, features])


@hypothesis_settings
@given(
    SEEDS,
    st.sampled_from([1, 8, 3000]),
    st.sampled_from([0, 0.002, 0.1, 0.9]),
    st.integers(1, 7),
)
def test_products_and_nearest_match_a_full_multiplication(seed, n_features, density, k):
    random = np.random.default_rng(seed)
    left, right = (
        make_unit_vectors(random, random.integers(1, 80), n_features, density)
        for _ in range(2)
    )
    expected, width = left @ right.T, len(right)
    sums = kernels.multiply_sparse(cells(left), cells(right))

    places = kernels.find_nonzero(sums, width)
    np.testing.assert_array_equal(places, np.nonzero(expected))
    np.testing.assert_allclose(
        kernels.get_values_at(sums, width, *places), expected[places]
    )
    for axis, lines in enumerate((expected, expected.T)):
        order = np.argsort(np.round(1 - lines, 6), axis=1, kind="stable")[:, :k]
        wanted = {
            (line, other)
            for line, others in enumerate(order)
            for other in others
            if lines[line, other] > 0
        }
        found = kernels.nearest(sums, width, k, axis)
        assert set(zip(found[axis], found[1 - axis])) == wanted


@hypothesis_settings
@given(SEEDS, st.sampled_from([1, 3, 5000]), st.integers(1, 5))
def test_best_scores_skip_barred_places(seed, n_items, k):
    random = np.random.default_rng(seed)
    left = random.normal(size=(60, 4))
    right = random.normal(size=(n_items, 4))
    barred = random.random((60, n_items)) < 0.4
    scores = np.where(barred, -np.inf, left @ right.T)
    best = -np.sort(-scores, axis=1)[:, :k]

    rows, columns, values, ranks = kernels.best_in_rows(
        left, right, *np.nonzero(barred), k
    )
    assert len(rows) == np.isfinite(best).sum()
    np.testing.assert_allclose(values, best[rows, ranks - 1])
    np.testing.assert_allclose(values, scores[rows, columns])


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
    )
)
def test_each_node_finds_the_lowest_one_connected_to_it(edges):
    groups = {node: {node} for edge in edges for node in edge}
    for one, other in edges:
        groups.update(dict.fromkeys(united := groups[one] | groups[other], united))
    found = kernels.label_components(*np.array(edges).T)
    assert dict(zip(*found)) == {node: min(group) for node, group in groups.items()}
