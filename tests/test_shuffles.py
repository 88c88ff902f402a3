"""Check shuffle keys and partition counts for joins and aggregations over all ratings or readers."""

import re

import pytest

from ratinglens.operators import audiences, skew
from ratinglens.operators.tallies import aggregate_by_item_and_reader
from ratinglens.plans import serving
from ratinglens.sources.scratch import materialize
from tests.support import assert_rows, make_df, get_physical_plan


@pytest.fixture
def plans_of(no_broadcast, data_dir, scratch_tables):
    return lambda query: get_physical_plan(query(no_broadcast, data_dir)) + "".join(
        table.plan for table in scratch_tables
    )


def test_aggregating_few_titles_from_large_catalogue_avoids_shuffle_by_isbn(
    no_broadcast,
):
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    books_df = materialize(
        no_broadcast.range(50_000).selectExpr(
            "string(id) AS isbn", "string(id DIV 2) AS title"
        )
    )
    ratings_df = materialize(
        no_broadcast.range(50_000).selectExpr(
            "1L AS user_id", "string(id) AS isbn", "4D AS rating"
        )
    )
    totals_df = aggregate_by_item_and_reader(
        books_df,
        ratings_df,
        make_df(no_broadcast, "title string, item_id bigint", [("7", 0)]),
    )
    assert "hashpartitioning(isbn" not in get_physical_plan(totals_df)
    assert_rows(totals_df, [(0, 1, 2, 8.0)])


def test_reader_recommendation_candidates_are_not_shuffled(plans_of):
    assert not re.search(
        r"hashpartitioning\(user_id#\w+, offered",
        plans_of(serving.reader_recommendations),
    )


def test_distinct_readers_are_counted_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    books_df = make_df(
        spark,
        "isbn string, publisher string, year_raw string",
        [("0", None, "1994"), ("1", None, None)],
    )
    ratings_df = spark.range(500).selectExpr(
        "id % 25 AS user_id", "string(id % 2) AS isbn", "4D AS rating"
    )
    totals_df = audiences.publisher_decade_totals(books_df, ratings_df)
    assert re.findall(
        r"hashpartitioning\([^)]*user_id[^)]*, (\d+)\)", get_physical_plan(totals_df)
    ) == ["150"]
    decade_rows = [("decade", None, decade, 250, 1, 25, 4.0) for decade in (1990, None)]
    assert_rows(
        totals_df,
        decade_rows
        + [(level, None, None, 500, 2, 25, 4.0) for level in ("publisher", "all")],
    )


def test_cold_start_recommendations_are_ranked_without_shuffle_by_reader(plans_of):
    assert "windowspecdefinition(user_id" not in plans_of(
        serving.cold_start_recommendations
    )
