"""Check physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from ratinglens.plans import analysis, preparation, profiling, serving


@pytest.fixture
def plan_of(no_broadcast, data_dir, capsys):
    def explain(query):
        query(no_broadcast, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(profiling.title_count_summary)
    assert "GreaterThan(rating,0.0)" in plan
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<isbn:string,title:string>",
        "struct<isbn:string,rating:double>",
    }
    assert "EqualTo(title,The Lantern of Orrowmere)" in plan_of(
        analysis.single_title_stats
    )


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(analysis.best_titles)
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(analysis.top_title_by_age_band)
    )


def test_skewed_isbn_is_salted_when_catalogue_is_too_large_to_broadcast(plan_of):
    assert re.search(
        r"hashpartitioning\(isbn#\d+, _left_salt", plan_of(preparation.popular_ratings)
    )


@pytest.mark.parametrize(
    "build",
    [analysis.author_stats, profiling.cleaning_funnel, serving.resolve_requests],
)
def test_all_joins_are_equi_joins(plan_of, build):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(build)
    )


def test_schema_report_skips_scans_and_table_shape_reads_no_columns(plan_of):
    assert "Scan parquet" not in plan_of(profiling.schema_report)
    assert set(re.findall(r"ReadSchema: (.*)", plan_of(profiling.table_shape))) == {
        "struct<>"
    }


@pytest.mark.parametrize(
    "build", [serving.random_title, serving.fallback_notices, serving.recommend_by_year]
)
def test_lightweight_queries_avoid_reader_vectors_and_arrow_udfs(
    plan_of, scratch_tables, build
):
    plans = [plan_of(build), *(table.plan for table in scratch_tables)]
    assert not re.search("feature#|InArrow", "".join(plans))
