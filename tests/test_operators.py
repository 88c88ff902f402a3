"""Tests comparing join, ranking, graph and text-matching operators with reference results."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratinglens.models.titles import TitleModel
from ratinglens.models.variants import recommend_by_year
from ratinglens.operators import exports, graphs, ranking, works
from ratinglens.operators.fuzzy import find_fuzzy_matches, find_closest_targets
from ratinglens.operators.skew import HotKeys, many_to_many_join, skew_join
from ratinglens.sources.schemas import BOOKS, RATINGS
from tests.shelf import BOOK_ROWS, RATING_ROWS
from tests.support import assert_rows, make_df, collect_rows


def make_skewed_df(spark, value_col, hot_key, n_rows=9000):
    """Build a DataFrame in which a third of the rows have ``hot_key`` and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, hot_key).when(
        F.col("id") % 6 != 1, F.col("id") + 10
    )
    return spark.range(n_rows).select(key.alias("key"), F.col("id").alias(value_col))


def test_hot_key_is_split_across_salt_buckets(no_broadcast):
    df = make_skewed_df(no_broadcast, "value", 1)
    bucket_counts = HotKeys(df, ["key"]).split(df).groupBy("key", "_salt").count()
    assert bucket_counts.agg(F.max("count")).first()[0] <= 9000 / 8
    assert bucket_counts.filter((F.col("key") > 1) & (F.col("_salt") != 0)).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, how):
    left = make_skewed_df(no_broadcast, "value", 1)
    right = make_df(
        no_broadcast,
        "key bigint, label string",
        [(1, "a"), (1, "b"), (12, "c"), (None, "d"), (-1, "e")],
    )
    assert collect_rows(skew_join(left, right, "key", how)) == collect_rows(
        left.join(right, "key", how)
    )


def test_many_to_many_join_handles_hot_keys_on_both_sides(no_broadcast):
    left = make_skewed_df(no_broadcast, "a", 12)
    right = make_skewed_df(no_broadcast, "b", 14)
    assert collect_rows(many_to_many_join(left, right, "key")) == collect_rows(
        left.join(right, "key")
    )
    joined = many_to_many_join(left, make_skewed_df(no_broadcast, "b", 12), "key")
    assert joined.filter("key = 12").count() == left.filter("key = 12").count() ** 2


def test_rows_are_numbered_across_partitions(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (group, value)
        for group, size in (("a", 700), ("b", 1), ("c", 99))
        for value in range(size)
    ]
    ranked = ranking.rank_all(
        make_df(no_broadcast, "kind string, value bigint", rows[::-1]),
        "kind",
        ["value"],
    )
    assert_rows(
        ranked,
        [
            (group, value, position, value + 1)
            for position, (group, value) in enumerate(rows, 1)
        ],
    )


def test_quantiles_are_not_interpolated(spark):
    sizes = range(1, 10)
    counts = make_df(
        spark,
        "size int, n bigint",
        [(size, n) for size in sizes for n in (None, *range(1, size + 1))],
    )
    quartiles = counts.groupBy("size").agg(
        *(ranking.count_quantile("n", percent) for percent in (25, 50, 75))
    )
    assert_rows(
        quartiles,
        [
            (size, *(math.ceil(size * quantile) for quantile in (0.25, 0.5, 0.75)))
            for size in sizes
        ],
    )


def test_connected_components_merge_long_chains_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    chain = random.Random(1).sample(range(100, 220), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 340)),
        (7, 7),
        (300, 500),
    ]
    nodes = make_df(
        session,
        "node bigint",
        [(node,) for node in (*chain, *range(300, 340), 500, 7, 8)],
    )
    actual = graphs.find_connected_components(
        nodes, "node", make_df(session, "one bigint, other bigint", edges), at_once=16
    )
    expected = [
        *((node, 100, 120) for node in chain),
        *((node, 300, 41) for node in (*range(300, 340), 500)),
    ]
    assert_rows(actual, [*expected, (7, 7, 1), (8, 8, 1)])


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = list(product((0, 1), (0, 1)))
    chain_edges = [
        edge
        for step in range(1, 5)
        for edge in ((step, step + 1), (step + 1, step + 1))
    ]
    edges = make_df(spark, "item_id bigint, user_id bigint", core_edges + chain_edges)
    assert_rows(
        graphs.find_bipartite_core(edges, 2, 2).select(edges.columns), core_edges
    )


def compute_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [1000, 6], ids=["roomy", "crowded"])
def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(spark, crowd):
    # The typos are synthetic test data.
    rng = random.Random(5)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "é", "\U0001f4da"])
                + text[index + rng.randrange(2) :]
            )
        return text

    targets = {
        "",
        "a",
        "ab",
        *(f"collected verses, volume {number}" for number in range(95, 125)),
    }
    targets |= {
        "".join(rng.choices("abé\U0001f4da", k=rng.randrange(1, 14))) for _ in range(40)
    }
    queries = {add_typos(text) for text in sorted(targets) for _ in range(2)}
    actual = find_fuzzy_matches(
        *(
            make_df(spark, "text string", zip([*texts, None]))
            for texts in (queries, targets)
        ),
        crowd,
    )
    assert_rows(
        actual,
        [
            (*pair, distance)
            for pair in product(queries, targets)
            if (distance := compute_edit_distance(*pair)) <= 2
        ],
    )


def test_closest_target_ranks_by_edit_distance_then_priority_then_text(no_broadcast):
    queries = make_df(
        no_broadcast, "text string", zip(["salt", "malt", "malt", "pepper", None])
    )
    targets = make_df(
        no_broadcast,
        "text string, place int",
        [("salt", 2), ("halt", 3), ("silts", 1), (None, 0)],
    )
    assert_rows(
        find_closest_targets(queries, targets),
        [("salt", 0, 2, "salt"), ("malt", 1, 2, "salt")],
    )


def test_match_works_merges_variants_and_separates_distinct_works(spark):
    expected_clusters = [
        [
            ("0306406152", "Salt & Stone", "Ann Vale"),
            ("2", "SALT &amp; STONE: A Novel", "VALE, ANN"),
            ("3", "Sált  and Stöne (Pocket Edition)", "Ann Vale"),
            ("4", "Ｓａｌｔ & Ｓｔｏｎｅ, Deluxe", "Ann Vale"),
            ("0-306-40615-2", "Salt & Stone", None),
            ("15", "Salt & Stone: Being an Account of a Voyage", "Ann Vale"),
            (
                "16",
                "Salt & Stone: Being an Account of a Voyage (Large Print)",
                "Ann Vale",
            ),
        ],
        [("5", "Salt & Stone", "Bo Reed")],
        [("6", "Salt & Stone", None)],
        [("7", "Salt & Stone: The Return", "Ann Vale")],
        [("8", "Salt & Stone, Volume 2", "Ann Vale")],
        [
            ("9", "Moss", "Cy Lund"),
            ("10", "Moss, Deluxe", "Cy Lund"),
            ("11", "moss", None),
        ],
        [("12", "Fern", "Di Orr"), ("12", "Fern, Deluxe", "Di Orr")],
        [("17", "The Colour of Salt", "Di Orr"), ("18", "The Color of Salt", "Di Orr")],
        [("19", "The Color of Salt", "Cy Lund")],
        *(
            [("20", title, "Di Orr")]
            for title in ("Henry VII", "Henry VIII", "Tides 1998", "Tides 1999")
        ),
        *([("21", title, "Di Orr")] for title in ("The Long Night", "The Long Light")),
        [("13", None, "Di Orr")],
        [("14", None, "Di Orr")],
    ]
    entries = [entry for cluster in expected_clusters for entry in cluster]
    books = make_df(spark, BOOKS, [(seq, *entry) for seq, entry in enumerate(entries)])
    original_and_sequel_ratings = [
        (user, isbn, 5) for user in (1, 2, 3) for isbn in ("2", "7")
    ]
    ratings = make_df(
        spark,
        RATINGS,
        [*original_and_sequel_ratings, (4, "15", 5), (1, "12", 5), (1, "9", 0)],
    )
    matched = works.match_works(books, ratings).toArrow()

    expected_work_seqs = [
        entries.index(cluster[0]) for cluster in expected_clusters for _ in cluster
    ]
    assert_rows(matched.select(["book_seq", "work_seq"]), enumerate(expected_work_seqs))
    summaries = set(
        collect_rows(
            matched.select(["work_title", "work_author", "n_entries", "n_ratings"])
        )
    )
    assert {
        ("SALT &amp; STONE: A Novel", "VALE, ANN", 7, 4),
        ("Fern", "Di Orr", 2, 1),
    } <= summaries


@pytest.mark.parametrize("n_authors", [3, 300])
def test_sequels_are_not_merged_regardless_of_subtitle_frequency(spark, n_authors):
    entries = list(enumerate(product(("Saga", "Saga: The Return"), range(n_authors))))
    books = make_df(
        spark,
        BOOKS,
        [
            (seq, str(seq), title, f"Author {number}")
            for seq, (title, number) in entries
        ],
    )
    ratings = make_df(
        spark, RATINGS, [(user, str(seq), 5) for seq, _ in entries for user in range(4)]
    )
    assert_rows(
        works.match_works(books, ratings).select("work_seq"),
        [(seq,) for seq, _ in entries],
    )


def test_pivot_has_column_per_selected_reader_and_row_per_model_title(spark):
    model = TitleModel.fit(
        make_df(spark, BOOKS, BOOK_ROWS), make_df(spark, RATINGS, RATING_ROWS), 2
    )
    pivoted = exports.pivot_readers(model.space, [3, 1, 77, 3])
    assert pivoted.columns == ["title", "3", "1", "77"]
    expected = {
        "Alpha": (0.0, 3.0),
        "Beta": (0.0, 6.0),
        "Gamma": (4.0, 0.0),
        "Delta": (3.0, 4.0),
        "Epsilon": (0.0, 0.0),
    }
    assert_rows(pivoted, [(title, *scores, 0.0) for title, scores in expected.items()])


def test_recommend_by_year_handles_isbn_shared_by_many_titles(spark):
    books = make_df(
        spark,
        BOOKS,
        [(seq, "1", f"Title {seq:02d}", None, "1999") for seq in range(40)],
    )
    recommendations = recommend_by_year(
        books, make_df(spark, "title string", [("Title 01",)]), k=2
    )
    assert_rows(
        recommendations.select("rank", "title", "distance"),
        [(1, "Title 00", 0.0), (2, "Title 02", 0.0)],
    )
