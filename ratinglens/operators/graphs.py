"""Iterative graph algorithms built from joins and aggregations over integer node ids.

No step collects adjacency lists, so the cost of a high-degree node is linear in its edges. Each loop saves
its state to the shared checkpoint directory, so executor loss only recomputes iterations since the last checkpoint.
"""

from collections.abc import Callable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.operators.kernels import label_components
from ratinglens.operators.packs import Columns
from ratinglens.operators.parts import Links, Part
from ratinglens.operators.skew import SkewedTable, skew_join
from ratinglens.sources.scratch import LoopState, iterate, materialize

# Probability that a random walk continues instead of restarting.
DAMPING_FACTOR = 0.85

# Number of edges that a task contracts in one batch.
EDGE_BATCH_SIZE = 1_000_000


def find_connected_components(
    nodes: DataFrame, id_column: str, edges: DataFrame, at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Add ``component`` (the lowest node id in the connected component) and ``component_size`` to ``nodes``.

    ``edges`` has two columns of node ids and is treated as undirected.
    """
    star_edges = contract_to_stars(edges, at_once)
    sizes = star_edges.groupBy("target").agg((F.count("*") + 1).alias("component_size"))
    members = skew_join(star_edges, sizes, "target").unionByName(
        sizes.withColumn("source", F.col("target"))
    )
    return nodes.join(
        members.withColumnRenamed("source", id_column), id_column, "left"
    ).select(
        *nodes.columns,
        F.coalesce("target", id_column).alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def contract_to_stars(edges: DataFrame, at_once: int = EDGE_BATCH_SIZE) -> DataFrame:
    """Return ``source, target`` edges that link each non-root node to the lowest node id in its component.

    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) takes O(log n) iterations on a
    path graph. Between rounds, each task contracts its own partition of about ``at_once`` edges locally.
    The input is materialized, so a retried task reads the same partition.
    """
    dedup_state, contracted_state, large_star_state = (
        LoopState(edges.sparkSession) for _ in range(3)
    )
    while True:
        edges = dedup_state.advance(
            _orient_edges(edges.toDF("source", "target")).distinct()
        )
        n_partitions = edges.count() // at_once + 1
        contracted = edges.coalesce(n_partitions).mapInArrow(
            _make_local_contraction_task(at_once), "source bigint, target bigint"
        )
        edges = contracted_state.advance(contracted)
        if n_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(large_star_state.advance(_large_star(edges)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.col(name).cast("bigint") for name in ("source", "target")]
    return edges.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
    )


def _make_local_contraction_task(
    at_once: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def contract_partition(batches):
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < at_once
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            nodes, roots = label_components(
                *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
            )
            yield pa.record_batch(
                {"source": nodes[nodes != roots], "target": roots[nodes != roots]}
            )

    return contract_partition


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("is_source"), F.count("*").alias("n_edges")
    )
    return degrees.filter(F.col("is_source") & (F.col("n_edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher-id neighbours to the lowest id among the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("source").alias("node")).agg(
        F.min("target").alias("lowest")
    )
    joined = skew_join(
        edges.withColumnRenamed("target", "node"), min_neighbours, "node", "left"
    )
    return joined.select(
        "source", F.coalesce("lowest", "node").alias("target")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower-id neighbours to the lowest id among them."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("lowest"))
    return min_neighbours.union(
        skew_join(edges, min_neighbours, "source").select("target", "lowest")
    ).toDF("source", "target")


def pagerank(
    nodes: DataFrame, edges: DataFrame, n_nodes: int, passes: int = 20
) -> DataFrame:
    """Compute PageRank as ``node, score`` from a table of node ids and ``source, target, share`` edges.

    ``share`` is the transition probability and must sum to 1 over each node's outgoing edges.
    """
    nodes = nodes.toDF("source")
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        "source", F.col("source").alias("target"), F.lit(0.0).alias("share")
    )
    out_edges = SkewedTable(materialize(self_loops.unionByName(edges)), "source")
    uniform_score = 1 / max(n_nodes, 1)

    def propagate_scores(scores: DataFrame) -> DataFrame:
        incoming_score = F.sum(F.col("score") * F.col("share"))
        contributions = out_edges.join(scores, strategy="merge").groupBy("target")
        return contributions.agg(
            (1 - DAMPING_FACTOR) * uniform_score + DAMPING_FACTOR * incoming_score
        ).toDF("source", "score")

    return iterate(
        nodes.withColumn("score", F.lit(uniform_score)), propagate_scores, passes
    ).toDF("node", "score")


def random_walk_with_restart(
    edges: DataFrame, items: DataFrame, start_id: int | None, passes: int = 10
) -> DataFrame:
    """Return ``item_id, score`` for a random walk on the item-reader graph that restarts at ``start_id``.

    ``edges`` is a materialized table of ``item_id, user_id``; duplicates count once. ``items`` is a materialized
    table with one row per item, whose other columns are kept. Unreached items are omitted from the result.
    """
    graph = Links(edges.select("item_id", "user_id"))

    def propagate_scores(partition: Part, contributions: Columns) -> Columns:
        if not contributions:
            return partition.per_item(), np.zeros(len(partition.item_ids))
        reader_contributions = (
            partition.per_reader(contributions[0][partition.item])
            / partition.per_reader()
        )
        return partition.per_item(), partition.per_item(
            reader_contributions[partition.reader]
        )

    def step(contributions: DataFrame | None) -> DataFrame:
        restart_prob = 1.0 if contributions is None else 1 - DAMPING_FACTOR
        sums = graph.sums(contributions, propagate_scores)
        return graph.values(
            sums,
            lambda _, ids, totals: [
                (DAMPING_FACTOR * totals[1] + restart_prob * (ids == start_id))
                / totals[0]
            ],
        )

    final_sums = graph.sums(
        iterate(step(None), step, passes - 1) if passes else None, propagate_scores
    )
    is_start = (F.col("item_id") == F.lit(start_id)).cast("double")
    score = (
        DAMPING_FACTOR * F.col("vector")[1]
        + (1 - DAMPING_FACTOR if passes else 1.0) * is_start
    )
    scores = materialize(
        graph.item_rows(final_sums)
        .select("item_id", score.alias("score"))
        .filter(F.col("score") > 0)
    )
    return scores.join(items, "item_id")


def find_bipartite_core(
    edges: DataFrame, min_items: int = 5, min_readers: int = 10
) -> DataFrame:
    """Return the largest subgraph with at least ``min_items`` items per reader and ``min_readers`` readers per item.

    ``edges`` is a materialized table of distinct ``item_id, user_id``. Readers and items below their minimum
    degree are pruned alternately until an iteration removes nothing. Each iteration only decrements the
    degrees on the opposite side; the edges themselves are filtered once, at the end.
    """
    min_degrees = {"user_id": min_items, "item_id": min_readers}
    states = {key: LoopState(edges.sparkSession) for key in min_degrees}
    degrees = {
        key: states[key].advance(edges.groupBy(key).count()) for key in min_degrees
    }
    for iteration, (key, other_key) in enumerate(
        cycle([("user_id", "item_id"), ("item_id", "user_id")])
    ):
        pruned_nodes = materialize(
            degrees[key].filter(F.col("count") < min_degrees[key]).select(key)
        )
        degrees[key] = degrees[key].filter(F.col("count") >= min_degrees[key])
        if iteration and pruned_nodes.isEmpty():
            break
        decrements = (
            skew_join(edges, pruned_nodes, key, "left_semi")
            .groupBy(other_key)
            .agg(F.count("*").alias("lost"))
        )
        new_degree = (F.col("count") - F.coalesce("lost", F.lit(0))).alias("count")
        degrees[other_key] = states[other_key].advance(
            degrees[other_key]
            .join(decrements, other_key, "left")
            .select(other_key, new_degree)
        )
    core_reader_edges = skew_join(edges, degrees["user_id"], "user_id", "left_semi")
    return materialize(
        skew_join(
            core_reader_edges,
            degrees["item_id"],
            "item_id",
            "left_semi",
            keys_like=edges,
        )
    )
