"""Test near-duplicate embedding grouping against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratinglens.llm import embeddings, queries
from ratinglens.llm.embedding_index import GraphIndexConfig
from ratinglens.llm.embeddings import THRESHOLD, group_similar_embeddings
from ratinglens.llm.proximity_graph import robust_prune
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def compute_reference_groups(vectors, labels):
    """Return ``(index, n_links, lowest index in its group)`` for each vector."""
    unit_vectors = np.array(vectors, float) / np.linalg.norm(
        np.array(vectors, float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= THRESHOLD)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    return list(
        zip(
            range(len(unit_vectors)),
            adjacency.sum(axis=1).tolist(),
            find_connected_components(len(unit_vectors), np.argwhere(adjacency)),
        )
    )


def test_pruning_drops_neighbour_reachable_via_closer_neighbour():
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    neighbours = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=3, alpha=1.2
    )
    assert neighbours[0].tolist() == [1, 3, -1]


def test_query_matches_reference_groups_on_sample_data(spark, larger_data_dir):
    table = (
        pq.read_table(f"{larger_data_dir}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pydict()
    )
    ids = table["vec_id"]
    reference_groups = compute_reference_groups(table["embedding"], table["label"])
    expected = [
        (ids[i], n_links, ids[root], i == root, 1.0)
        for i, n_links, root in reference_groups
    ]
    assert_rows(queries.embedding_duplicates(spark, larger_data_dir), expected)


def test_sharded_search_with_dense_cluster_has_no_false_links_and_high_recall(
    no_broadcast,
):
    rng = np.random.default_rng(5)
    small_clusters = np.repeat(rng.normal(size=(250, 24)), 4, axis=0) + rng.normal(
        scale=0.2, size=(1000, 24)
    )
    dense_cluster = rng.normal(size=24) + rng.normal(scale=0.05, size=(500, 24))
    vectors = np.vstack([small_clusters, dense_cluster, small_clusters[:40]])
    embeddings_df = make_df(
        no_broadcast,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 1) for i, vector in enumerate(vectors)],
    )
    actual = sorted(
        collect_rows(
            group_similar_embeddings(
                embeddings_df, index=GraphIndexConfig(region_size=300, shard_size=100)
            )
        )
    )
    expected = compute_reference_groups(vectors, [1] * len(vectors))
    assert all(
        row[1] <= expected_row[1] and expected[row[2]][2] == expected_row[2]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        np.mean(
            [row[:3] == expected_row for row, expected_row in zip(actual, expected)]
        )
        >= 0.95
    )
    assert actual[0][3] >= 0.95


def test_invalid_vectors_are_unlinked_and_duplicates_are_linked(spark):
    unlinked_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(unlinked_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    expected = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    above_threshold, below_threshold = (
        [cosine, math.sqrt(1 - cosine**2)]
        for cosine in (THRESHOLD + 1e-9, THRESHOLD - 1e-9)
    )
    rows += [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (None, [1e200, 0.0], 1),
        (2, above_threshold, 1),
        (1, below_threshold, 1),
    ]
    expected += [(3, 3, 1), (3, 3, 1), (None, 3, 1), (2, 4, 1), (1, 1, 1)]
    assert_rows(
        group_similar_embeddings(
            with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        ).drop("recall"),
        expected,
    )


def test_recall_audit_raises_when_search_misses_the_only_link(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(40, 24))
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 1) for i, vector in enumerate([*vectors, vectors[0] + 0.01])],
    )
    empty_links_df = make_df(spark, "node bigint, n_links bigint, root bigint", [])
    monkeypatch.setattr(embeddings, "search_links", lambda *_: empty_links_df)
    with pytest.raises(RuntimeError, match="only 0.0%"):
        group_similar_embeddings(embeddings_df, audit_size=4)


def test_recall_audit_terminates_when_there_are_no_links(spark):
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [(i, vector, 1) for i, vector in enumerate(np.eye(4))]
    )
    assert_rows(
        group_similar_embeddings(embeddings_df, audit_size=2),
        [(i, 0, i, 1.0) for i in range(4)],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
