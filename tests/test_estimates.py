"""Tests comparing approximations and model outputs with exact results and held-out data."""

import numpy as np
import pytest
from ratinglens.plans.profiling import approx_title_readers
from ratinglens.plans.shared_sql import (
    JOINED_CTE,
    IS_POSITIVE_RATING,
    NEIGHBOUR_SEARCH_CTES,
    model,
)
from ratinglens.plans.similarity import approx_title_neighbours
from ratinglens.plans.similarity_sql import LONG_TAIL_NEIGHBOURS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parametrize_query,
    collect_rows,
    run_sql,
    fetch_sql_row,
)

EXPLICIT_RATING_FILTER = (
    "user_id IS NOT NULL AND isbn IS NOT NULL AND rating BETWEEN 1 AND 10"
)


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@parametrize_query("approx_count_quartiles")
def test_approx_quartiles_are_within_rank_error_bound(result, data_dir):
    statement = f"WITH {JOINED_CTE} SELECT count(*) AS n FROM joined WHERE title IS NOT NULL GROUP BY title ORDER BY n"
    counts = run_sql(statement, data_dir)["n"].to_numpy()
    assert result["percent"].to_pylist() == [25, 50, 75]
    for percent, n_titles, estimate in collect_rows(result):
        assert n_titles == len(counts)
        assert (
            np.abs(
                np.flatnonzero(counts == estimate) + 1 - percent / 100 * n_titles
            ).min()
            <= 0.001 * n_titles + 1
        )


@parametrize_query("approx_most_rated_isbns")
def test_reports_all_heavy_hitter_isbns(result, data_dir):
    exact = dict(
        collect_rows(
            run_sql(
                "SELECT isbn, count(*) FROM ratings WHERE isbn IS NOT NULL GROUP BY ALL",
                data_dir,
            )
        )
    )
    total = sum(exact.values())
    reported = dict(collect_rows(result))
    assert {isbn for isbn, count in exact.items() if count >= 0.001 * total} <= set(
        reported
    )
    assert all(
        count == exact[isbn] >= 0.0005 * total for isbn, count in reported.items()
    )


@pytest.mark.parametrize("tables", ["data_dir", "larger_data_dir"])
def test_approx_distinct_reader_counts_are_within_tolerance(
    request, no_broadcast, tables
):
    data_dir = request.getfixturevalue(tables)
    result = approx_title_readers(no_broadcast, data_dir)
    statement = """SELECT title, count(DISTINCT user_id)
        FROM (SELECT user_id, isbn FROM ratings UNION SELECT user_id, isbn FROM rating_feed) JOIN books USING (isbn)
        WHERE title IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""
    exact = dict(collect_rows(run_sql(statement, data_dir)))
    estimated = dict(collect_rows(result))
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[title] - count) <= max(0.05 * count, 1)
        for title, count in exact.items()
    )


def assert_near_optimal(
    result, search_ctes: str, min_similarity_ratio: float, data_dir: str
):
    n_actual, n_expected, similarity_ratio, max_distance_error, n_misranked = (
        fetch_sql_row(
            f"""WITH {search_ctes}, found (query_title, rank, title, given) AS (FROM result),
        checked AS (
            SELECT *, row_number() OVER (PARTITION BY query_title ORDER BY given, title) AS place
            FROM found JOIN distances USING (query_title, title) WHERE title <> query_title)
        SELECT count(DISTINCT (query_title, title)), (SELECT count(*) FROM neighbours),
            sum(1 - distance) / (SELECT sum(1 - distance) FROM neighbours), max(abs(given - distance)),
            count(*) FILTER (rank <> place OR rank > 5)
        FROM checked""",
            data_dir,
            result=result,
        )
    )
    assert result.num_rows == n_actual == n_expected
    assert (
        similarity_ratio >= min_similarity_ratio
        and max_distance_error < 1e-9
        and n_misranked == 0
    )


@parametrize_query("approx_title_neighbours")
def test_approx_title_neighbours_are_near_optimal_on_small_catalogue(result, data_dir):
    assert_near_optimal(result, f"{model(10)}, {NEIGHBOUR_SEARCH_CTES}", 0.9, data_dir)


def test_approx_title_neighbours_are_near_optimal_on_larger_catalogue(
    spark, larger_data_dir
):
    result = approx_title_neighbours(spark, larger_data_dir).toArrow()
    assert_near_optimal(
        result, f"{model(10)}, {NEIGHBOUR_SEARCH_CTES}", 0.9, larger_data_dir
    )
    assert collect_rows(result) != collect_rows(
        run_sql(LONG_TAIL_NEIGHBOURS, larger_data_dir)
    )


@parametrize_query("approx_similar_readers")
def test_approx_similar_readers_are_near_optimal(result, data_dir):
    transposed_cte = f"""cells (feature, title, value) AS (
        WITH {model()} SELECT * FROM cells QUALIFY count(*) OVER (PARTITION BY feature) >= 5)"""
    assert_near_optimal(
        result, f"{transposed_cte}, {NEIGHBOUR_SEARCH_CTES}", 0.8, data_dir
    )


@parametrize_query("match_duplicate_works")
def test_every_entry_belongs_to_one_work(result, data_dir):
    entries = result.select(["book_seq", "isbn", "title", "author"])
    assert_matches_sql(
        entries, "SELECT book_seq, isbn, title, author FROM books", data_dir
    )
    pdf = result.to_pandas()
    works = pdf.groupby("work_seq").book_seq
    assert (pdf.work_seq == works.transform("min")).all() and (
        pdf.n_entries == works.transform("size")
    ).all()
    nonempty = pdf[(pdf.title != "") & (pdf.author != "")]
    assert (
        nonempty.groupby(
            [nonempty.title.str.lower(), nonempty.author.str.lower()]
        ).work_seq.nunique()
        == 1
    ).all()


@parametrize_query("similar_works")
def test_similar_works_match_exact_neighbour_search(result, result_of, data_dir):
    work_ratings_cte = f"""joined AS (
        SELECT work_seq AS title, work_seq AS book_seq, user_id, rating
        FROM ratings JOIN (SELECT DISTINCT isbn, work_seq FROM works) USING (isbn) WHERE {IS_POSITIVE_RATING})"""
    statement = f"""WITH {model(joined=work_ratings_cte)}, {NEIGHBOUR_SEARCH_CTES}
        SELECT a.work_seq, a.work_title, rank, b.work_seq, b.work_title, b.work_author, distance
        FROM neighbours JOIN works a ON a.book_seq = query_title JOIN works b ON b.book_seq = neighbours.title"""
    assert result.num_rows > 0
    assert_rows(
        result,
        collect_rows(
            run_sql(statement, data_dir, works=result_of("match_duplicate_works"))
        ),
    )
