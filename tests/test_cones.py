"""Tests comparing cone-pruned top-k search with brute-force scoring."""

import numpy as np
import pytest

from ratinglens.operators import cones
from ratinglens.operators.kernels import best_in_rows

EMPTY_PAIRS = np.empty((2, 0), np.int64)


@pytest.mark.parametrize("n_items", [1, 3, 700])
def test_cone_pruning_preserves_scores_and_tie_breaking(n_items):
    # Small integers produce exact sums, many ties and zero vectors.
    rng = np.random.default_rng(n_items)
    queries, items = (
        rng.integers(-2, 3, (size, 3)).astype(float) for size in (300, n_items)
    )
    excluded_pairs = np.nonzero(rng.random((300, n_items)) < 0.3)
    thresholds = np.where(rng.random(300) < 0.5, -np.inf, rng.integers(-2, 9, 300))
    exact = np.column_stack(best_in_rows(queries, items, *excluded_pairs, 5))
    actual = np.column_stack(
        cones.top_k_by_cones(queries, items, excluded_pairs, thresholds, 5)
    )
    assert (
        actual.tolist()
        == exact[exact[:, 2] >= thresholds[exact[:, 0].astype(int)]].tolist()
    )


def test_increasing_score_threshold_prunes_most_cones(monkeypatch):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(15, 16)), 400, axis=0) + rng.normal(
        scale=0.3, size=(6000, 16)
    )
    scored_pair_counts = []

    def best_in_rows_spy(queries, items, *args):
        scored_pair_counts.append(len(queries) * len(items))
        return best_in_rows(queries, items, *args)

    monkeypatch.setattr(cones, "best_in_rows", best_in_rows_spy)
    actual = cones.top_k_by_cones(
        points, points, EMPTY_PAIRS, np.full(6000, -np.inf), 5
    )
    assert (
        actual[1].tolist() == best_in_rows(points, points, *EMPTY_PAIRS, 5)[1].tolist()
    )
    assert sum(scored_pair_counts) <= 0.2 * 6000**2
