"""Tests that trained models recover known patterns in synthetic ratings and handle minimal or empty input."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglens.models import insights, readers, tastes
from ratinglens.models.recommender import Recommender
from ratinglens.models.titles import TitleModel
from ratinglens.sources.schemas import BOOKS, RATINGS, READERS
from tests.support import assert_rows, make_df, collect_rows

N_TITLES, N_GENRES, N_READERS = 48, 6, 600


@pytest.fixture(scope="module")
def genres(spark):
    """Return a model fitted on readers who each favour one genre, and a held-out title from that genre per reader."""
    rng = np.random.default_rng(11)
    ratings, held_out = [], {}
    for user in range(N_READERS):
        held_out[user], *train_titles = rng.choice(
            np.arange(user % N_GENRES, N_TITLES, N_GENRES), 4, replace=False
        )
        ratings += [
            (user, str(title), rng.integers(1, 11))
            for title in {*train_titles, rng.integers(N_TITLES)}
        ]
    books = make_df(
        spark, BOOKS, [(title, str(title), str(title)) for title in range(N_TITLES)]
    )
    return TitleModel.fit(books, make_df(spark, RATINGS, ratings), 1), held_out


def test_embeddings_cluster_titles_by_genre(genres):
    model, _ = genres
    rows = collect_rows(
        tastes.find_embedding_neighbours(model, tastes.compute_title_embeddings(model))
    )
    same_genre = [
        (int(title) - int(other)) % N_GENRES == 0
        for title, _, neighbours in rows
        for other in neighbours
    ]
    assert len(same_genre) == 5 * N_TITLES and np.mean(same_genre) > 0.95


def test_reloaded_taste_model_recommends_held_out_titles(spark, genres, tmp_path):
    model, held_out = genres
    tastes.TasteModel.fit(model).save(str(tmp_path))
    recommendations = collect_rows(
        tastes.TasteModel.load(spark, str(tmp_path)).recommend()
    )
    # Baseline: five random picks among equally popular titles would have a hit rate of about 1/9.
    assert (
        sum(int(title) == held_out[user] for user, _, title, _ in recommendations)
        > 0.7 * N_READERS
    )


def test_held_out_ages_do_not_leak_into_estimates(spark):
    ratings = make_df(spark, RATINGS, [(user, str(user % 4), 0) for user in range(80)])
    ages = make_df(spark, READERS, [(user, 20 + 10 * (user % 4)) for user in range(70)])
    baseline = readers.estimate_ages(ages, ratings)
    held_out = [user for user, _, is_test, _ in collect_rows(baseline) if is_test]
    perturbed = ages.withColumn(
        "age", F.when(F.col("user_id").isin(held_out), 99.0).otherwise(F.col("age"))
    )
    assert held_out
    assert_rows(
        readers.estimate_ages(perturbed, ratings).drop("known_age"),
        collect_rows(baseline.drop("known_age")),
    )


def test_single_title_model_returns_no_recommendations(spark):
    model = TitleModel.fit(
        make_df(spark, BOOKS, [(1, "1", "Only")]),
        make_df(spark, RATINGS, [(1, "1", 5)]),
        1,
    )
    responses = Recommender.of(model).responses(
        make_df(spark, "request_id bigint, title string", [(1, "Only")])
    )
    assert_rows(responses, [(1, False, "Only", 0, '{"recommendations":[]}')])
    assert_rows(insights.title_pagerank(model, passes=2), [("Only", 1.0)])


def test_empty_model_returns_not_found_response(spark):
    recommender = Recommender.of(
        TitleModel.fit(make_df(spark, BOOKS, []), make_df(spark, RATINGS, []))
    )
    requests = make_df(spark, "request_id bigint, title string", [(1, "Any")])
    ((*metadata, response),) = collect_rows(recommender.responses(requests))
    assert (
        metadata == [1, True, None, 0] and json.loads(response)["recommendations"] == []
    )
    assert json.loads(response)["message"] == "Buku tidak ditemukan di dalam data"
    assert recommender.fallbacks(requests).isEmpty()
