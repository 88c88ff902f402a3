"""Check distributed similarity searches against brute-force pairwise comparison in NumPy."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglens.operators import approximate, tiles
from ratinglens.operators.cosine import VectorSpace
from ratinglens.operators.dense import top_k_by_dot_product
from ratinglens.operators.tiles import Matrix, TilingConfig, compute_dot_products
from ratinglens.sources.scratch import materialize
from tests.support import assert_rows, make_df, collect_rows

# Small enough to force many blocks, routing by feature, and sharding.
SMALL_TILING = TilingConfig(block_items=8, tile_cells=90, few_copies=1)


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(7)
    values = rng.integers(1, 11, (60, 200)) * (rng.random((60, 200)) < 0.03)
    values[5] = rng.integers(1, 11, 200)  # An item with every feature
    values[:40, 9] = 3  # A feature shared by most items
    values[21] = values[20]
    values[22] = 2 * values[20]
    values[:, 0], values[[2, 50]] = 0, 0
    values[50, 0] = 4  # Item 50 shares no features, and item 2 is all zeros
    return values.astype(float)


def make_vector_space(spark, values):
    cells_df = make_df(
        spark,
        "item_id bigint, feature bigint, value double",
        zip(*np.nonzero(values), values[values > 0]),
    )
    return VectorSpace(
        spark.range(len(values)).toDF("item_id"), materialize(cells_df), len(values)
    )


def compute_cosine_similarities(values):
    unit_vectors = values / np.maximum(
        np.linalg.norm(values, axis=1, keepdims=True), 1e-300
    )
    return unit_vectors @ unit_vectors.T


def compute_reference_neighbours(values, k, query_ids=None):
    distances = np.round(1 - compute_cosine_similarities(values), 6) + 9 * np.eye(
        len(values)
    )
    return [
        (query, int(item), float(distances[query, item]), rank)
        for query in query_ids or range(len(values))
        for rank, item in enumerate(
            np.argsort(distances[query], kind="stable")[: min(k, len(values) - 1)], 1
        )
    ]


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), SMALL_TILING], ids=["roomy", "cramped"]
)
@pytest.mark.parametrize(
    "queries", [None, [2, 5, 50, *range(14, 30)]], ids=["all", "some"]
)
def test_nearest_is_exact_regardless_of_tiling(spark, matrix, tiling, queries):
    space = replace(make_vector_space(spark, matrix), tiling=tiling)
    queries_df = space.items.filter(F.col("item_id").isin(queries)) if queries else None
    assert_rows(
        space.nearest(5, queries_df), compute_reference_neighbours(matrix, 5, queries)
    )


def test_nearest_is_exact_without_broadcasts(no_broadcast, matrix):
    assert_rows(
        replace(make_vector_space(no_broadcast, matrix), tiling=SMALL_TILING).nearest(
            3
        ),
        compute_reference_neighbours(matrix, 3),
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_small_vector_space_returns_fewer_than_k_neighbours(spark, matrix, size):
    assert_rows(
        make_vector_space(spark, matrix[:size]).nearest(5),
        compute_reference_neighbours(matrix[:size], 5),
    )


def test_threshold_applies_after_summing_across_shards(spark, matrix):
    cells_df = make_vector_space(spark, matrix).cells.withColumnRenamed(
        "value", "weight"
    )
    dot_products = matrix @ matrix.T
    shared_counts = (matrix > 0).astype(int) @ (matrix > 0).T
    pairs = [
        pair for pair in np.argwhere(dot_products >= 60).tolist() if pair[0] != pair[1]
    ]
    result_df = compute_dot_products(
        Matrix(cells_df, 60, 10**6), at_least=60, count_shared=True, tiling=SMALL_TILING
    )
    assert_rows(
        result_df,
        [(i, j, float(dot_products[i, j]), int(shared_counts[i, j])) for i, j in pairs],
    )


@pytest.mark.parametrize(
    "search",
    [
        partial(approximate.search_among_peers, growth=1.3, smallest=12),
        partial(approximate.search_sorted_windows, window=16, window_cells=1600),
    ],
    ids=["among peers", "sorted windows"],
)
def test_approximate_search_returns_k_neighbours_with_exact_distances(
    spark, matrix, search
):
    rows = collect_rows(
        approximate.audited_nearest(
            make_vector_space(spark, matrix), 5, search, 0.8, n_audited=12
        )
    )
    cosines = compute_cosine_similarities(matrix)
    assert (
        len(rows)
        == len({(query, item) for query, item, _, _ in rows if query != item})
        == 5 * len(matrix)
    )
    assert all(
        distance == pytest.approx(1 - cosines[query, item], abs=1e-6)
        for query, item, distance, _ in rows
    )
    assert sum(1 - row[2] for row in rows) >= 0.8 * sum(
        1 - row[2] for row in compute_reference_neighbours(matrix, 5)
    )


def test_vector_with_many_features_is_a_neighbour_candidate(spark, matrix):
    values = matrix.copy()
    values[5, 101:], values[6] = 0, 0
    values[6, :100] = values[5, :100]
    candidates = collect_rows(
        approximate.search_sorted_windows(
            make_vector_space(spark, values), 5, window=16, window_cells=16 * 99
        )
    )
    assert {(query, item) for query, item, dot in candidates if dot > 0.95} >= {
        (5, 6),
        (6, 5),
    }


def test_failed_audit_recomputes_only_low_quality_neighbour_lists(spark, matrix):
    cosines = compute_cosine_similarities(matrix) - 9 * np.eye(60)
    second_best = np.argsort(-cosines, axis=1)[:, 1]
    candidates = [second_best[query] if query % 2 else query + 1 for query in range(60)]

    def stub_search(space, k):
        rows = [
            (query, item, cosines[query, item]) for query, item in enumerate(candidates)
        ]
        return make_df(spark, "query_id bigint, item_id bigint, dot double", rows)

    total_similarity = sum(
        1 - row[2]
        for row in collect_rows(
            approximate.audited_nearest(
                make_vector_space(spark, matrix), 1, stub_search, 0.8
            )
        )
    )
    assert (
        0.8
        <= total_similarity
        / sum(1 - row[2] for row in compute_reference_neighbours(matrix, 1))
        < 0.99
    )


def test_full_tiles_emit_only_top_scoring_pairs(spark):
    # All pairs of the 120 items share features, and the cells fill four blocks.
    cells_df = make_vector_space(
        spark, np.random.default_rng(1).uniform(1, 10, (120, 20))
    ).unit_cells
    result_df = compute_dot_products(
        Matrix(cells_df, 120, 2400), k=2, tiling=TilingConfig(tile_cells=2 * 32 * 20)
    )
    assert result_df.count() <= 120 * 4 * 3


def test_triangular_partitioning_row_count_is_bounded_by_unordered_pairs(spark):
    values = (np.random.default_rng(2).random((600, 100)) < 0.03).astype(float)
    partitioned = tiles._partition_triangular(
        Matrix(make_vector_space(spark, values).unit_cells, 600, 2000),
        TilingConfig(block_items=2),
    )
    item_counts = values.sum(axis=0)
    assert partitioned.grid.n_item_blocks == 300
    assert (
        partitioned.grid.packed_in_tiles(partitioned.cells).count()
        <= (item_counts * (item_counts - 1) / 2).sum()
    )


def test_dense_scoring_prunes_most_blocks_for_clustered_vectors(spark, scratch_tables):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(20, 16)), 30, axis=0) + rng.normal(
        scale=0.2, size=(600, 16)
    )
    items_df = make_df(spark, "item_id bigint, vector array<double>", enumerate(points))
    exclusions_df = make_df(spark, "query_id bigint, item_id bigint", [])
    result_df = top_k_by_dot_product(
        items_df.toDF("query_id", "vector"),
        items_df,
        exclusions_df,
        k=1,
        block_items=30,
    )
    assert_rows(
        result_df.select("query_id", "item_id"),
        enumerate((points @ points.T).argmax(axis=1).tolist()),
    )
    routes = [
        row[-1]
        for table in scratch_tables
        if "blocks" in table.rows.columns
        for row in collect_rows(table.rows)
    ]
    assert len(routes) == 2 * 600 and sum(map(len, routes)) <= 0.2 * 600 * 20


def test_dense_scores_are_exact_across_pruned_blocks(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(40, 3))
    items = rng.normal(size=(90, 3)) * rng.lognormal(size=(90, 1))
    exclusion_mask = rng.random((40, 90)) < 0.2
    exclusion_mask[0], exclusion_mask[1, 2:] = True, True
    scores = np.where(exclusion_mask, -np.inf, queries @ items.T)
    expected = [
        (query, int(item), float(row[item]), rank)
        for query, row in enumerate(scores)
        for rank, item in enumerate(np.argsort(-row)[:4], 1)
        if np.isfinite(row[item])
    ]
    result_df = top_k_by_dot_product(
        make_df(spark, "query_id bigint, vector array<double>", enumerate(queries)),
        make_df(spark, "item_id bigint, vector array<double>", enumerate(items)),
        make_df(spark, "query_id bigint, item_id bigint", np.argwhere(exclusion_mask)),
        k=4,
        block_items=8,
    )
    assert_rows(result_df, expected)
