"""Check every registered query with a deterministic result against its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ratinglens.plans.registry import QUERIES
from tests.odd_rows import write_empty_tables
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, query_fn in QUERIES.items()
    if find_spec(f"{query_fn.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query_fn.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(query, result, data_dir):
    assert result.num_rows > 0
    assert_matches_sql(result, SQL_STATEMENTS[query], data_dir)


@pytest.mark.parametrize(
    "name",
    ["recommend_for_requests", "rating_facts", "title_stats", "reader_recommendations"],
)
def test_query_matches_reference_sql_with_broadcast_joins(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "table_profile",
        "key_integrity_report",
        "cleaning_funnel",
        "title_count_summary",
        "matrix_shape",
        "threshold_sweep",
        "single_title_stats",
        "exploratory_report",
        "recommender_hit_rate",
    ],
)
def test_report_returns_rows_for_empty_tables(spark, tmp_path, name):
    write_empty_tables(tmp_path)
    report = QUERIES[name](spark, str(tmp_path)).toArrow()
    assert report.num_rows > 0
    assert_matches_sql(report, SQL_STATEMENTS[name], str(tmp_path))


@pytest.mark.parametrize(
    "name", ["load_books_csv", "merge_book_updates", "stream_daily_top_titles"]
)
def test_rerun_on_same_output_is_idempotent(spark, data_dir, tmp_path, name):
    QUERIES[name](spark, data_dir, str(tmp_path))
    commits = sorted(tmp_path.glob("**/_commits/*"))
    assert_matches_sql(
        QUERIES[name](spark, data_dir, str(tmp_path)), SQL_STATEMENTS[name], data_dir
    )
    assert commits and sorted(tmp_path.glob("**/_commits/*")) == commits
