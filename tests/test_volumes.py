"""Tests that the recommender's shuffle and storage volumes stay proportional to its input size."""

import re
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from ratinglens.models import insights, variants
from ratinglens.models.recommender import Recommender, deduplicate_requests, recommend
from ratinglens.models.titles import TitleModel, counts_before_and_after
from ratinglens.operators import stripes, works
from ratinglens.operators.tiles import TilingConfig
from ratinglens.plans import changes
from ratinglens.sources.logs import Inbox
from ratinglens.sources.schemas import (
    BOOKS,
    RATING_FEED,
    RATINGS,
    READERS,
    TITLE_REQUESTS,
)
from ratinglens.sources.scratch import materialize
from ratinglens.streaming.requests import Conversions, RequestAnswers
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    write_table,
)
from tests.test_search import compute_reference_neighbours, make_vector_space


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(3)
    return (rng.integers(1, 11, (30, 400)) * (rng.random((30, 400)) < 0.2)).astype(
        float
    )


@pytest.fixture(scope="module")
def books(spark):
    return make_df(spark, BOOKS, [(i, str(i), f"title {i}") for i in range(4)])


def test_broadcastable_norms_are_excluded_from_packed_rows(spark, values, monkeypatch):
    pack_inputs = []
    original_in_packs = stripes.in_packs
    monkeypatch.setattr(
        stripes,
        "in_packs",
        lambda df, part: pack_inputs.append(df) or original_in_packs(df, part),
    )
    space = replace(
        make_vector_space(spark, values), tiling=TilingConfig(block_items=8)
    )
    expected = compute_reference_neighbours(values, 3)
    assert_rows(space.nearest(3), expected)
    assert_rows(
        space.nearest(3, space.items.filter("item_id > 25")),
        [row for row in expected if row[0] > 25],
    )
    assert [collect_rows(df.select("squares").distinct()) for df in pack_inputs] == [
        [(1.0,)]
    ] * 2


def test_rating_counts_for_both_models_are_computed_in_one_pass(
    spark, books, data_dir, scratch_tables
):
    base_df = make_df(
        spark,
        RATINGS,
        [
            (1, "0", 5.0),
            (2, "0", 5.0),
            (1, "1", 5.0),
            (None, "2", 5.0),
            (None, "2", 5.0),
        ],
    )
    added_df = make_df(
        spark, RATINGS, [(3, "0", 0.0), (3, "1", 5.0), (3, "2", 5.0), (3, "3", 5.0)]
    )
    before_df, after_df = counts_before_and_after(books, base_df, added_df, 2)
    assert_rows(before_df, [("title 0", 2, True, 0)])
    assert_rows(
        after_df,
        [("title 0", 2, True, 0), ("title 1", 2, True, 1), ("title 2", 3, True, 2)],
    )
    scratch_tables.clear()
    changes.neighbour_changes(spark, data_dir)
    assert (
        sum(
            "has_reader" in table.plan and "rating:double" in table.plan
            for table in scratch_tables
        )
        == 1
    )


def test_offers_are_stored_once_and_match_next_day_ratings_in_any_arrival_order(
    spark, books, tmp_path
):
    requested_at = datetime(2024, 3, 1, 23, tzinfo=UTC)
    rated_at = requested_at + timedelta(hours=2)
    neighbours_df = make_df(
        spark, "query_title string, rank int, title string", [("title 0", 1, "title 1")]
    )
    inboxes = Inbox(spark, f"{tmp_path}/requests", TITLE_REQUESTS), Inbox(
        spark, f"{tmp_path}/feed", RATING_FEED
    )
    job = Conversions(*inboxes, f"{tmp_path}/job", books, neighbours_df)
    for batch_id, (request_user_ids, rating_user_ids) in enumerate(
        [([1], []), ([], [1, 2]), ([2], [])]
    ):
        requests = [
            (user_id, "title 0", user_id, requested_at) for user_id in request_user_ids
        ]
        events = [
            (user_id, user_id, "1", 5.0, rated_at, rated_at)
            for user_id in rating_user_ids
        ]
        write_table(tmp_path / f"requests/{batch_id}.parquet", TITLE_REQUESTS, requests)
        write_table(tmp_path / f"feed/{batch_id}.parquet", RATING_FEED, events)
        job.catch_up()
    assert_rows(job.result(), [(1, 1, 1, 1), (2, 2, 2, 1)])
    assert job.conversions.read("offers").count() == 2


@pytest.fixture(scope="module")
def model(spark, books):
    ratings = [
        (user_id, str(i), 4.0) for user_id in range(3) for i in (user_id, user_id + 1)
    ]
    return TitleModel.fit(books, make_df(spark, RATINGS, ratings), 1)


def test_age_band_membership_is_not_materialized(spark, model, scratch_tables):
    readers_df = make_df(
        spark,
        READERS,
        [(0, 15.0), (0, 16.0), (0, None), (1, 20.5), (None, 30.0), (9, 30.0)],
    )
    expected_10_to_20 = [
        ("10-20", "title 0", 1, "title 1", 0.0),
        ("10-20", "title 1", 1, "title 0", 0.0),
    ]
    expected_51_plus = [
        ("51+", f"title {i}", 1, f"title {j}", 0.292893)
        for i, j in [(0, 1), (1, 0), (2, 1)]
    ]
    assert_rows(
        variants.neighbours_by_age_band(model, readers_df, 1),
        expected_10_to_20 + expected_51_plus,
    )
    assert not any("membership" in table.rows.columns for table in scratch_tables)


@pytest.fixture(scope="module")
def requests(spark):
    requested_at = datetime(2024, 3, 1, tzinfo=UTC)
    return make_df(
        spark,
        TITLE_REQUESTS,
        [(i, f"title {i % 6}", 1, requested_at) for i in range(600)] * 2,
    )


def count_runs(df, column):
    return len(list(groupby(df.toArrow()[column].to_pylist())))


def test_identical_responses_are_contiguous(model, requests):
    responses_df = Recommender.of(model).responses(deduplicate_requests(requests))
    assert responses_df.count() == 600
    assert count_runs(responses_df, "response") == 8


def test_task_sizing_samples_readers_and_keeps_neighbours_exact(
    spark, values, monkeypatch
):
    calls = []
    original_overlap_of = stripes.Overlap.of

    def record_overlap(cells, one_in=1):
        calls.append((one_in, original_overlap_of(cells, one_in)))
        return calls[-1][1]

    monkeypatch.setattr(stripes.Overlap, "of", record_overlap)
    space = replace(
        make_vector_space(spark, values),
        tiling=TilingConfig(block_items=8, tile_cells=1000),
    )
    assert_rows(space.nearest(3), compute_reference_neighbours(values, 3))
    ((sampling_interval, overlap),) = calls
    assert sampling_interval == 3
    assert overlap.n_products == pytest.approx(
        (np.count_nonzero(values, axis=0) ** 2).sum(), rel=0.25
    )


def test_match_works_avoids_full_ratings_shuffle_and_limits_title_materialization(
    no_broadcast, scratch_tables
):
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    book_exprs = (
        "string(id) AS isbn",
        "md5(string(id DIV 2)) AS title",
        "IF(id = 1, NULL, 'Ann Ash') AS author",
    )
    books = materialize(
        no_broadcast.range(6000).selectExpr("id AS book_seq", *book_exprs)
    )
    ratings_df = materialize(
        no_broadcast.range(6000).selectExpr(
            "id AS user_id", "string(id) AS isbn", "4D AS rating"
        )
    )
    scratch_tables.clear()
    matched_df = works.match_works(books, ratings_df).select(
        "book_seq", "work_seq", "n_ratings"
    )
    assert_rows(matched_df, [(i, i - i % 2, 2) for i in range(6000)])
    assert sum("title" in table.rows.columns for table in scratch_tables) == 2
    (sequels_plan,) = (
        table.plan for table in scratch_tables if "n_both" in table.rows.columns
    )
    assert "hashpartitioning(isbn" not in sequels_plan


def test_hit_rate_does_not_shuffle_recommended_titles(spark, books, model):
    holdout_df = make_df(
        spark,
        RATINGS,
        [(0, "1", 5.0), (0, "2", 5.0), (0, "2", 6.0), (0, "3", 5.0), (9, "0", 5.0)],
    )
    hit_rates_df = insights.hit_rate(model, books, holdout_df, 2)
    assert not re.search(
        r"Exchange hashpartitioning.*\n.*partial_min\(rank",
        get_physical_plan(hit_rates_df),
    )
    assert_rows(hit_rates_df, [(1, 2, 0, 0.0), (2, 2, 1, 0.5)])


def test_stream_looks_up_only_titles_and_writes_identical_answers_together(
    model, requests, tmp_path, scratch_tables
):
    requests.coalesce(1).write.parquet(f"{tmp_path}/requests")
    inbox = Inbox(requests.sparkSession, f"{tmp_path}/requests", TITLE_REQUESTS)
    answers_df = RequestAnswers(inbox, f"{tmp_path}/job", lambda: model).catch_up()
    assert scratch_tables[-1].rows.dtypes == [
        ("seed_id", "bigint"),
        ("titles", "array<string>"),
    ]
    assert answers_df.count() == 600
    assert count_runs(answers_df.filter("NOT is_fallback"), "recommended") <= 4 * len(
        answers_df.inputFiles()
    )


def test_fallbacks_materialize_and_join_only_unmatched_requests(
    model, requests, scratch_tables
):
    fallbacks_df = Recommender.of(model).fallbacks(deduplicate_requests(requests))
    assert [
        table.rows.count()
        for table in scratch_tables
        if "request_id" in table.rows.columns
    ] == [200]
    assert (fallbacks_df.count(), count_runs(fallbacks_df, "seed_title")) == (200, 4)


def test_recommendations_for_same_query_title_are_contiguous(model, requests):
    recommendations_df = recommend(model, requests, 1)
    nearest_titles = ["title 1", "title 0", "title 3", "title 2"]
    expected = [
        (i, f"title {i % 6}", nearest_titles[i % 6]) for i in range(600) if i % 6 < 4
    ]
    assert_rows(
        recommendations_df.select("request_id", "query_title", "title"), expected
    )
    assert count_runs(recommendations_df, "query_title") == 4
