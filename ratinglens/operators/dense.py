"""Exact top-k dot product search between two tables of low-dimensional dense vectors.

Items are clustered by direction and partitioned into blocks by norm. Each query probes its most
promising block first, then only the blocks whose upper bound exceeds its ``k``-th score
(based on Teflioudi et al., LEMP, SIGMOD 2015). Blocks are large, so a query is shuffled to few tasks.
Each task splits its block into narrow cones, prunes them in the same way with a threshold that
tightens after each cone, and emits at most ``k`` rows per query.
"""

import math
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import SEED
from ratinglens.functions.draws import hash_to_fraction
from ratinglens.functions.vectors import dot, get_element_at
from ratinglens.operators.cones import (
    Cones,
    top_k_by_cones,
    fit_spherical_kmeans,
    normalize_rows,
)
from ratinglens.operators.kernels import find_nearest_centroids, to_matrix
from ratinglens.operators.ranking import rank_all, top_per_group
from ratinglens.operators.skew import skew_join
from ratinglens.session import limit_numpy_threads
from ratinglens.sources.scratch import materialize, materialize_numeric

# Maximum items and queries per task. Blocks are replicated per task and queries are replicated
# per block, so both limits are as large as task memory comfortably allows.
BLOCK_ITEMS = 262_144
TASK_QUERIES = 262_144

# Queries per task scale with the block size at this ratio, subject to a minimum.
_QUERIES_PER_ITEM = 8
_MIN_QUERIES = 16_384

# Every task holds the bounds of all blocks, so beyond roughly this count the block size grows instead.
MAX_BLOCKS = 4096

_ROUTING_BATCH_SIZE = 1024

# Items sampled per cluster to fit the centroids, which only affect how items are partitioned.
_SAMPLE_PER_DIRECTION = 32


def top_k_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``query_id, item_id, score, rank`` for each query's top ``k`` items by dot product.

    ``queries`` has ``query_id, vector`` and ``items`` has ``item_id, vector``; both should be
    materialized. ``excluded`` lists distinct ``query_id, item_id`` pairs to omit from the search.
    """
    limit_numpy_threads(items.sparkSession)
    n_items = items.count()
    if n_items <= block_items:
        probes = queries.withColumn("to_beat", F.lit(math.nan))
        single_block_inputs = (
            df.withColumn("block", F.lit(0)) for df in (probes, items, excluded)
        )
        return materialize_numeric(_score_blocks(*single_block_inputs, k))

    items = _assign_blocks(
        items, n_items, max(block_items, math.ceil(n_items / MAX_BLOCKS))
    )
    excluded = skew_join(excluded, items.select("item_id", "block"), "item_id")
    route_to_blocks = _build_block_router(items)

    def probe_blocks(query_df: DataFrame, threshold: Column) -> DataFrame:
        blocks = route_to_blocks("vector", threshold).alias("blocks")
        routes = materialize_numeric(
            query_df.select("query_id", "vector", threshold.alias("to_beat"), blocks)
        )
        probes = routes.select(
            "query_id", "vector", "to_beat", F.explode("blocks").alias("block")
        )
        return _score_blocks(
            probes, items, excluded.join(probes, ["query_id", "block"], "left_semi"), k
        )

    first_pass = materialize_numeric(probe_blocks(queries, F.lit(math.nan)))
    thresholds = first_pass.filter(F.col("rank") == k).select("query_id", "score")
    second_pass = probe_blocks(
        queries.join(thresholds, "query_id", "left"),
        F.coalesce("score", F.lit(-math.inf)),
    )
    return materialize_numeric(
        top_per_group(
            first_pass.union(second_pass), ["query_id"], [F.desc("score"), "item_id"], k
        )
    )


def _assign_blocks(items: DataFrame, n_items: int, block_size: int) -> DataFrame:
    """Add ``length`` and ``block``, where a block has up to ``block_size`` items of similar direction and norm."""
    n_clusters = math.ceil(n_items / block_size)
    sample = items.orderBy(hash_to_fraction(SEED, "item_id")).limit(
        n_clusters * _SAMPLE_PER_DIRECTION
    )
    centroids = fit_spherical_kmeans(to_matrix(sample.toArrow()["vector"]), n_clusters)

    @F.arrow_udf("bigint")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centroids(to_matrix(vectors), centroids))

    norm = F.sqrt(dot(F.col("vector"), F.col("vector")))
    clustered = materialize(
        items.withColumns({"direction": assign_cluster("vector"), "length": norm})
    )
    cluster_sizes = dict(clustered.groupBy("direction").count().collect())
    block_offsets = accumulate(
        (math.ceil(cluster_sizes.get(i, 0) / block_size) for i in range(n_clusters)),
        initial=0,
    )
    block = get_element_at(block_offsets, F.col("direction")) + F.floor(
        (F.col("rank") - 1) / block_size
    )
    ranked = rank_all(clustered, "direction", ["length", "item_id"])
    return ranked.select(
        "item_id", "vector", "length", block.cast("int").alias("block")
    )


def _build_block_router(items: DataFrame) -> Callable[..., Column]:
    """Build a UDF that maps a query vector and a score threshold to the blocks to probe.

    A NaN threshold selects the most promising block. Any other value selects the remaining blocks
    whose upper bound exceeds it. The bound comes from each block's bounding box, and from its
    maximum norm and the bounding cone around its mean.
    """
    coordinates = items.select(
        "block", "item_id", F.posexplode("vector").alias("axis", "value")
    )
    boxes = coordinates.groupBy("block", "axis").agg(
        F.min("value"), F.avg("value"), F.max("value")
    )
    boxes = boxes.toArrow().sort_by([("block", "ascending"), ("axis", "ascending")])
    n_blocks = boxes["block"][-1].as_py() + 1
    box_min, centroids, box_max = (
        column.to_numpy().reshape(n_blocks, -1).T for column in boxes.columns[2:]
    )
    axes = normalize_rows(centroids.T)
    means = items.sparkSession.createDataFrame(
        pa.table({"block": np.arange(n_blocks), "mean": axes.tolist()})
    )
    cosine = F.coalesce(
        F.try_divide(dot(F.col("vector"), F.col("mean")), "length"), F.lit(-1.0)
    )
    cone_stats = (
        items.join(F.broadcast(means), "block")
        .groupBy("block")
        .agg(F.max("length"), F.min(cosine))
    )
    cones = Cones(
        axes,
        *(
            column.to_numpy()
            for column in cone_stats.toArrow().sort_by("block").columns[1:]
        ),
    )

    @F.arrow_udf("array<int>")
    def route_to_blocks(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        routes = []
        for start in range(0, len(vectors), _ROUTING_BATCH_SIZE):
            batch = to_matrix(vectors.slice(start, _ROUTING_BATCH_SIZE))
            batch_thresholds = thresholds.slice(start, _ROUTING_BATCH_SIZE).to_numpy()
            box_bounds = np.maximum(batch, 0) @ box_max + np.minimum(batch, 0) @ box_min
            probe_mask = (
                np.minimum(box_bounds, cones.bounds(batch)) > batch_thresholds[:, None]
            )
            # Both passes must pick the same first block; einsum's summation order is independent of batching.
            first_block = np.einsum("qd,db->qb", batch, centroids).argmax(axis=1)
            probe_mask[np.arange(len(batch)), first_block] = np.isnan(batch_thresholds)
            offsets = np.concatenate([[0], np.cumsum(probe_mask.sum(axis=1))])
            routes.append(
                pa.ListArray.from_arrays(
                    offsets, np.nonzero(probe_mask)[1].astype(np.int32)
                )
            )
        return pa.concat_arrays(routes)

    return route_to_blocks


def _score_blocks(
    probes: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each probe's top ``k`` items scoring at least its ``to_beat`` threshold, ranked within the block."""
    # Safe to collect: one row per block, and there are at most 2 * MAX_BLOCKS blocks.
    probe_counts = dict(probes.groupBy("block").count().collect())
    max_block_size = items.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    queries_per_task = min(
        max(_QUERIES_PER_ITEM * max_block_size, _MIN_QUERIES), TASK_QUERIES
    )
    task_counts = (
        probe_counts.get(block, 0) // queries_per_task + 1
        for block in range(max(probe_counts, default=0) + 1)
    )
    n_partitions = F.coalesce(
        get_element_at(task_counts, F.col("block")), F.lit(1)
    ).cast("int")
    # Exclusions are shuffled together with the probes, as rows with a null vector.
    query_side = probes.unionByName(excluded, allowMissingColumns=True)
    query_side = query_side.withColumn(
        "part", F.pmod(F.xxhash64("query_id"), n_partitions).cast("int")
    )
    item_side = items.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_partitions - 1))
    )
    schema = pa.schema(
        {"query_id": "int64", "item_id": "int64", "score": "float64", "rank": "int32"}
    )

    def score_block(query_rows, item_rows):
        is_probe = query_rows["vector"].is_valid().to_numpy()
        probe_rows = query_rows.filter(is_probe).sort_by("query_id")
        exclusions = query_rows.filter(~is_probe)
        if not len(probe_rows):
            return schema.empty_table()
        item_rows = item_rows.sort_by("item_id")
        query_ids = probe_rows["query_id"].to_numpy()
        item_ids = item_rows["item_id"].to_numpy()
        exclusions = exclusions.filter(
            np.isin(exclusions["query_id"].to_numpy(), query_ids)
        )
        excluded_rows = np.searchsorted(query_ids, exclusions["query_id"].to_numpy())
        rows, columns, scores, ranks = top_k_by_cones(
            to_matrix(probe_rows["vector"]),
            to_matrix(item_rows["vector"]),
            (
                excluded_rows,
                np.searchsorted(item_ids, exclusions["item_id"].to_numpy()),
            ),
            np.fmax(probe_rows["to_beat"].to_numpy(), -np.inf),
            k,
        )
        return pa.table(
            [query_ids[rows], item_ids[columns], scores, ranks], schema=schema
        )

    cogrouped = query_side.groupBy("block", "part").cogroup(
        item_side.groupBy("block", "part")
    )
    return cogrouped.applyInArrow(
        score_block, "query_id bigint, item_id bigint, score double, rank int"
    )
