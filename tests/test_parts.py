"""Check iterative algorithms on partitioned edges against NumPy. No iteration may shuffle or persist reader values."""

import numpy as np
import pyarrow as pa
import pytest
from ratinglens.models.tastes import TasteModel
from ratinglens.models.titles import TitleModel
from ratinglens.operators import cones
from ratinglens.operators.dense import top_k_by_dot_product
from ratinglens.operators.graphs import random_walk_with_restart
from ratinglens.operators.scores import compute_bias_adjusted_ratings
from ratinglens.sources.scratch import materialize
from tests.support import assert_rows, make_df, get_physical_plan, collect_rows

N_ITEMS, N_READERS, N_RATINGS = 50, 2000, 60_000


@pytest.fixture(scope="module")
def drawn():
    rng = np.random.default_rng(6)
    user = rng.integers(0, N_READERS, N_RATINGS)
    item = rng.integers(0, N_ITEMS, N_RATINGS)
    return user, item, 1.0 + user % 4 + item % 3 + rng.integers(0, 5, N_RATINGS)


@pytest.fixture
def ratings(no_broadcast, drawn):
    user, item, rating = drawn
    arrow_table = pa.table(
        {"user_id": user, "isbn": item.astype(str), "rating": rating}
    )
    return materialize(no_broadcast.createDataFrame(arrow_table))


@pytest.fixture
def books(no_broadcast):
    rows = [(item, str(item), str(item)) for item in range(N_ITEMS)]
    return make_df(no_broadcast, "book_seq bigint, isbn string, title string", rows)


def has_readers_join(scratch_tables, result_df):
    return any(
        "Join [user_id" in plan
        for plan in [
            get_physical_plan(result_df),
            *(table.plan for table in scratch_tables),
        ]
    )


def test_taste_factors_project_the_matrix_without_joining_readers(
    books, ratings, drawn, scratch_tables
):
    model = TasteModel.fit(TitleModel.fit(books, ratings), 3, passes=2)
    interactions = np.zeros((N_READERS, N_ITEMS))
    interactions[drawn[:2]] = 1
    reader_factors = np.array(
        [vector for _, vector in sorted(collect_rows(model.readers))]
    )
    title_factors = sorted(
        (int(title), vector) for _, title, vector in collect_rows(model.titles)
    )
    np.testing.assert_allclose(
        [vector for _, vector in title_factors], interactions.T @ reader_factors
    )
    assert not has_readers_join(scratch_tables, model.titles)


def test_tens_of_thousands_of_items_are_scored_in_one_pass(spark, scratch_tables):
    queries, items = np.split(np.random.default_rng(8).normal(size=(20_030, 3)), [30])
    result_df = top_k_by_dot_product(
        make_df(spark, "query_id bigint, vector array<double>", enumerate(queries)),
        materialize(
            make_df(spark, "item_id bigint, vector array<double>", enumerate(items))
        ),
        make_df(spark, "query_id bigint, item_id bigint", []),
        k=1,
    )
    assert_rows(
        result_df.select("query_id", "item_id"),
        enumerate((queries @ items.T).argmax(axis=1).tolist()),
    )
    assert not any("blocks" in table.rows.columns for table in scratch_tables)


def test_task_scores_queries_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(cones, "_BOUNDS_AT_ONCE", 20)
    queries, items = np.split(np.random.default_rng(9).normal(size=(640, 3)), [40])
    order = np.argsort(-queries @ items.T, axis=1)
    rows, columns, *_ = cones.top_k_by_cones(
        queries, items, (np.arange(40), order[:, 0]), np.full(40, -np.inf), 1
    )
    assert (rows.tolist(), columns.tolist()) == (list(range(40)), order[:, 1].tolist())


def test_bias_adjustment_avoids_readers_join(books, ratings, drawn, scratch_tables):
    (user, item, rating), reader_bias = drawn, np.zeros(N_READERS)
    for _ in range(3):
        title_bias = np.bincount(item, rating - rating.mean() - reader_bias[user]) / (
            10 + np.bincount(item)
        )
        reader_bias = np.bincount(user, rating - rating.mean() - title_bias[item]) / (
            15 + np.bincount(user)
        )
    result_df = compute_bias_adjusted_ratings(books, ratings, passes=3)
    assert_rows(
        result_df.select("title", "adjusted_rating"),
        zip(map(str, range(N_ITEMS)), rating.mean() + title_bias),
    )
    assert not has_readers_join(scratch_tables, result_df)


def test_random_walk_deduplicates_edges_and_avoids_readers_join(
    no_broadcast, ratings, drawn, scratch_tables
):
    adjacency = np.zeros((N_READERS, N_ITEMS))
    restart = np.eye(N_ITEMS)[7]
    adjacency[drawn[:2]], scores = 1, restart
    for _ in range(3):
        scores = (
            0.85
            * adjacency.T
            @ (adjacency @ (scores / adjacency.sum(axis=0)) / adjacency.sum(axis=1))
            + 0.15 * restart
        )
    edges_df = ratings.selectExpr("CAST(isbn AS bigint) AS item_id", "user_id")
    result_df = random_walk_with_restart(
        edges_df, no_broadcast.range(N_ITEMS).toDF("item_id"), 7, passes=3
    )
    assert_rows(result_df, enumerate(scores))
    assert not has_readers_join(scratch_tables, result_df)
