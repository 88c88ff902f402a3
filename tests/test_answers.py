"""Tests for queries that sample a random seed title: recommendations must match whichever title is sampled."""

import json
from collections import Counter, defaultdict

import pytest

from ratinglens.plans.shared_sql import MODEL_AND_NEIGHBOURS_CTES
from tests.support import parametrize_query, collect_rows, run_sql

NOT_FOUND_MESSAGE = (
    "Buku tidak ditemukan di dalam data, coba rekomendasi kami berdasarkan buku '{}'"
)


@pytest.fixture(scope="module")
def lists(data_dir):
    statement = f"""WITH {MODEL_AND_NEIGHBOURS_CTES}
        SELECT query_title, titles.title, author, year_raw AS year, image_url_l AS image_url, publisher, distance
        FROM neighbours JOIN titles USING (title) JOIN books USING (book_seq) ORDER BY rank"""
    neighbours_by_title = defaultdict(list)
    for row in run_sql(statement, data_dir).to_pylist():
        neighbours_by_title[row.pop("query_title")].append(row)
    return dict(neighbours_by_title)


@pytest.fixture(scope="module")
def requests(data_dir):
    return dict(
        collect_rows(run_sql("SELECT request_id, title FROM title_requests", data_dir))
    )


@parametrize_query("recommend_fallback")
def test_unmatched_requests_get_recommendations_for_their_seed_title(
    result, lists, requests
):
    seeds = dict(collect_rows(result.select(["request_id", "seed_title"])))
    assert set(seeds) == {
        request_id for request_id, title in requests.items() if title not in lists
    }
    expected = [
        (
            request_id,
            requests[request_id],
            seed,
            NOT_FOUND_MESSAGE.format(seed),
            rank,
            *list(book.values())[:4],
        )
        for request_id, seed in seeds.items()
        for rank, book in enumerate(lists[seed], 1)
    ]
    assert Counter(collect_rows(result)) == Counter(expected)
    seed_counts = Counter(seeds.values())
    assert set(seed_counts) == set(lists)
    assert max(seed_counts.values()) < 3 * len(seeds) / len(lists)


@parametrize_query("fallback_notices")
def test_fallback_sampling_is_deterministic(result, result_of):
    assert set(collect_rows(result)) == set(
        collect_rows(result_of("recommend_fallback").select(result.column_names))
    )


@parametrize_query("answer_requests_json")
def test_every_request_gets_one_json_response(result, lists, requests):
    assert sorted(result["request_id"].to_pylist()) == sorted(requests)
    for request_id, is_fallback, seed, n_recommendations, response in collect_rows(
        result
    ):
        assert is_fallback == (requests[request_id] not in lists)
        assert n_recommendations == 5
        if is_fallback:
            expected = [
                {name: book[name] for name in ("title", "author", "year", "image_url")}
                for book in lists[seed]
            ]
            assert json.loads(response) == {
                "message": NOT_FOUND_MESSAGE.format(seed),
                "recommendations": expected,
            }
        else:
            assert seed == requests[request_id]
            assert json.loads(response) == {"recommendations": lists[seed]}


@parametrize_query("stream_answer_requests")
def test_streaming_responses_match_expected_recommendations(result, lists, requests):
    titles_by_seed = {
        seed: [book["title"] for book in books] for seed, books in lists.items()
    }
    assert sorted(result["request_id"].to_pylist()) == sorted(requests)
    for request_id, is_fallback, recommended_titles, fallback_titles in collect_rows(
        result
    ):
        assert is_fallback == (requests[request_id] not in titles_by_seed)
        assert recommended_titles == titles_by_seed.get(requests[request_id], [])
        assert fallback_titles in (titles_by_seed.values() if is_fallback else [[]])


@parametrize_query("reader_pivot")
def test_pivot_includes_all_model_titles(result, lists):
    assert (
        sorted(result["title"].to_pylist()) == sorted(lists)
        and result.num_columns == 21
    )


@parametrize_query("random_title")
def test_random_title_is_in_model(result, lists):
    (title,) = result["title"].to_pylist()
    assert title in lists


@parametrize_query("recommend_random_title")
def test_recommend_random_title_formats_neighbours_of_sampled_title(
    result, result_of, lists
):
    (seed,) = result_of("random_title")["title"].to_pylist()
    expected = [(seed, 0, seed, 0.0, f"Recommendations for {seed}:")]
    for rank, book in enumerate(lists[seed], 1):
        title, distance = book["title"], book["distance"]
        expected.append(
            (
                seed,
                rank,
                title,
                distance,
                f"{rank}: {title}, with distance of {distance:.6f}:",
            )
        )
    assert collect_rows(result) == expected
