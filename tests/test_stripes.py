"""Check the results and task output row counts of matrix products over many items."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratinglens.models import variants
from ratinglens.operators.approximate import search_among_peers
from ratinglens.operators.cosine import cosine_distance, keep_nearest
from ratinglens.operators.packs import pack, unpack
from ratinglens.operators.tiles import Matrix, TilingConfig, compute_dot_products
from tests.support import assert_rows, make_df, get_physical_plan, collect_rows
from tests.test_search import compute_reference_neighbours, make_vector_space

BOOKS = "book_seq bigint, isbn string, title string"
RATINGS = "user_id bigint, isbn string, rating double"


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    nonzero_mask = rng.random((120, 40)) < np.linspace(0.05, 0.9, 120)[:, None]
    nonzero_mask[:, 0] = True
    return (rng.integers(1, 11, nonzero_mask.shape) * nonzero_mask).astype(float)


def rank_neighbours(products_df, k):
    return keep_nearest(
        products_df.select(
            "query_id", "item_id", cosine_distance(F.col("dot")).alias("distance")
        ),
        k,
    )


def test_pack_unpack_round_trip_is_lossless():
    columns = [
        np.array([-(2**63), 2**63 - 1]),
        np.array([2**63 - 1, 0, 7]),
        np.array([1 / 3, -np.inf]),
        np.arange(0),
    ]
    assert [column.tolist() for column in unpack(pa.scalar(pack(*columns)))] == [
        column.tolist() for column in columns
    ]


def test_tasks_emit_only_final_top_k_regardless_of_item_count(spark, values):
    result_df = compute_dot_products(
        Matrix(make_vector_space(spark, values).unit_cells, 120, 4800),
        k=2,
        tiling=TilingConfig(block_items=8),
    )
    assert result_df.count() == 120 * 2
    assert_rows(rank_neighbours(result_df, 2), compute_reference_neighbours(values, 2))


def test_product_is_exact_when_feature_is_too_large_for_one_task(
    spark, values, scratch_tables
):
    space = replace(
        make_vector_space(spark, values[::4]),
        tiling=TilingConfig(block_items=8, tile_cells=40, few_copies=1),
    )
    assert_rows(space.nearest(3), compute_reference_neighbours(values[::4], 3))
    assert "multiply_tile" in scratch_tables[-1].plan


def test_long_tail_titles_are_scored_against_model_titles_without_tiling(
    spark, scratch_tables
):
    books_df = make_df(
        spark, BOOKS, [(item, str(item), f"title {item}") for item in range(2102)]
    )
    ratings = [
        (user, str(item), 4.0) for user in range(2, 2102) for item in (user, user % 2)
    ]
    result_df = variants.neighbours_for_unpopular_titles(
        books_df, make_df(spark, RATINGS, ratings)
    )
    distance = round(1 - 1050**-0.5, 6)
    assert_rows(
        result_df,
        [
            (f"title {user}", 1, f"title {user % 2}", distance, 1)
            for user in range(2, 2102)
        ],
    )
    assert not any("multiply_tile" in table.plan for table in scratch_tables)


def test_striped_peer_search_matches_tiled_and_emits_one_row_per_neighbour(
    spark, values
):
    space = replace(
        make_vector_space(spark, values), tiling=TilingConfig(block_items=8)
    )
    string_feature_space = replace(
        space, cells=space.cells.withColumn("feature", F.col("feature").cast("string"))
    )
    striped_df, tiled_df = (
        search_among_peers(s, 2, growth=1.3, smallest=12)
        for s in (space, string_feature_space)
    )
    assert striped_df.count() == 120 * 2
    assert (
        collect_rows(rank_neighbours(striped_df, 2))
        == collect_rows(rank_neighbours(tiled_df, 2))
        != collect_rows(space.nearest(2))
    )


def test_pairs_above_threshold_are_computed_once_and_emitted_symmetrically(
    spark, values
):
    cells_df = make_vector_space(spark, values).cells.withColumnRenamed(
        "value", "weight"
    )
    dot_products = values @ values.T
    result_df = compute_dot_products(
        Matrix(cells_df, 120, 4800),
        at_least=400,
        tiling=TilingConfig(block_items=8, tile_cells=8000),
    )
    assert_rows(
        result_df,
        [
            (*pair, dot_products[*pair])
            for pair in np.argwhere(dot_products >= 400).tolist()
            if pair[0] != pair[1]
        ],
    )
    assert "Generate inline" in get_physical_plan(result_df)
