"""A flat proximity graph over all vectors, built and searched in partitions of bounded size.

The graph follows Subramanya et al. (NeurIPS 2019): points are clustered into overlapping shards, each
shard is robust-pruned in a separate task, and each point's adjacency lists are merged. Every point is
then used as a query in a range search that starts from the shard medoids.

Each task searches one *region* of the graph. Sets of comparable vectors too large for one task are first
clustered hierarchically into overlapping regions. A dense cluster that cannot be split this way is
hash-partitioned into *parts*, and each part is queried with the points of every other, so no link is lost.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.llm import proximity_graph as graphs
from ratinglens.llm.classes import merge_components, replicate_to_tiles
from ratinglens.operators.skew import skew_join
from ratinglens.sources.scratch import materialize

# Maximum number of subregions per split, and approximate sample size per subregion for fitting centroids.
_MAX_BRANCHES = 256
_SAMPLE_PER_BRANCH = 32

# A region with more than this fraction of its parent's points is treated as a dense cluster.
_DENSE_CLUSTER_FRACTION = 0.9

# The search runs in single precision, so it accepts candidates up to this far below the threshold.
_TOLERANCE = 1e-4

_NODE_COLUMNS = ("node", "draw", "copies", "vector")


@dataclass(frozen=True)
class GraphIndexConfig:
    """Build and search parameters for the graph index.

    Each point belongs to up to ``overlap`` clusters and keeps up to ``degree`` neighbours per shard.
    ``beam`` is the beam width, excluding nodes already in range. A build task holds at most ``shard_size``
    points, and a search task about twice ``region_size``.
    """

    region_size: int = 8_192
    shard_size: int = 1_024
    overlap: int = 2
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12


def search_links(
    nodes: DataFrame, threshold: float, config: GraphIndexConfig
) -> DataFrame:
    """Find links between similar nodes and return a materialized ``node, n_links, root`` table.

    ``nodes`` is a materialized ``node, space, draw, copies, vector`` table, where ``draw`` is a vector hash.
    Only nodes in the same ``space`` are compared. A node gets one row per task that found links to it,
    with the total ``copies`` of its matches and a root node from its connected component. Each link is
    verified in double precision and counted once; individual links are never emitted.
    """
    region_members = materialize(_assign_regions(nodes, threshold, config))
    shard_adjacency = _build_adjacency_lists(
        _assign_shards(region_members, threshold, config), config
    )
    merged_adjacency = shard_adjacency.groupBy("region", "node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.bool_or("is_medoid").alias("is_medoid"),
    )
    tiles = replicate_to_tiles(
        region_members.join(merged_adjacency, ["region", "node"]), F.col("n_parts")
    )

    def search_group(key: tuple, tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by([("part", "ascending"), ("draw", "ascending")])
        return _search_tile(sorted_tile, key[1:], threshold, config.beam)

    grouped_tiles = tiles.groupBy("region", "low_part", "high_part")
    return materialize(
        grouped_tiles.applyInArrow(
            search_group, "node bigint, n_links bigint, root bigint"
        )
    )


def _assign_regions(
    nodes: DataFrame, threshold: float, config: GraphIndexConfig
) -> DataFrame:
    """Return one row per node and region, with ``part``, ``n_parts`` and the node's ``earlier`` regions."""
    members = nodes.select(
        *_NODE_COLUMNS,
        F.col("space").alias("region"),
        F.lit(math.inf).alias("parent_size"),
    )
    should_split = (F.col("size") > config.region_size) & (
        F.col("size") <= _DENSE_CLUSTER_FRACTION * F.col("parent_size")
    )
    levels = []
    while True:
        region_sizes = materialize(
            members.groupBy("region", "parent_size").agg(F.count("*").alias("size"))
        )
        members_with_size = skew_join(
            members.drop("parent_size"), region_sizes, "region"
        )
        levels.append(members_with_size.filter(~should_split))
        if region_sizes.filter(should_split).isEmpty():
            break
        members = materialize(
            _split_large_regions(
                members_with_size.filter(should_split), threshold, config
            )
        )
    n_parts = F.ceil(F.col("size") / config.region_size)
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("region")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return reduce(DataFrame.unionByName, levels).select(
        "region",
        *_NODE_COLUMNS,
        n_parts.alias("n_parts"),
        F.pmod("draw", n_parts).alias("part"),
        F.collect_list("region").over(preceding_window).alias("earlier"),
    )


def _split_large_regions(
    members: DataFrame, threshold: float, config: GraphIndexConfig
) -> DataFrame:
    """Reassign the members of oversized regions to smaller subregions.

    If two linked points lie on opposite sides of a boundary, one is within half the link distance of it,
    so only points within that margin are replicated to additional regions.
    """
    margin = math.sqrt(2 - 2 * threshold) / 2

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = graphs.normalize_vectors(sample.sort_by("draw")["vector"])
        centroids = graphs.fit_cluster_centres(
            points, sample["branches"][0].as_py(), threshold
        )
        return (
            sample.select(["region", "n_blocks"])
            .slice(0, 1)
            .append_column("centres", pa.array([centroids.tolist()]))
        )

    def assign_branches(block: pa.Table, block_centroids: pa.Table) -> pa.Table:
        rows = np.arange(len(block))
        branches = np.zeros(len(block), np.int64)
        if len(block) and len(block_centroids):
            centroids = graphs.normalize_vectors(block_centroids["centres"][0].values)
            rows, branches = graphs.assign_clusters(
                graphs.normalize_vectors(block["vector"]),
                centroids,
                config.overlap,
                margin,
            )
        return block.take(rows).append_column("branch", pa.array(branches))

    n_blocks = F.ceil(F.col("size") / config.region_size)
    n_branches = F.least(2 * config.overlap * n_blocks, F.lit(_MAX_BRANCHES))
    sample = members.filter(
        F.pmod(F.xxhash64("draw", "region"), "size") < n_branches * _SAMPLE_PER_BRANCH
    )
    sample = sample.select(
        "region",
        "draw",
        "vector",
        n_blocks.alias("n_blocks"),
        n_branches.alias("branches"),
    )
    region_centroids = sample.groupBy("region").applyInArrow(
        fit_centroids, "region bigint, n_blocks bigint, centres array<array<double>>"
    )
    centroids_per_block = region_centroids.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    blocks = members.withColumn("block", F.pmod("draw", n_blocks))
    cogrouped = blocks.groupBy("region", "block").cogroup(
        centroids_per_block.groupBy("region", "block")
    )
    return cogrouped.applyInArrow(
        assign_branches, f"{blocks.schema.toDDL()}, branch bigint"
    ).select(
        *_NODE_COLUMNS,
        F.xxhash64("region", "branch").alias("region"),
        F.col("size").cast("double").alias("parent_size"),
    )


def _assign_shards(
    region_members: DataFrame, threshold: float, config: GraphIndexConfig
) -> DataFrame:
    """Return one row per node and shard. Oversized clusters are split round-robin, each in its own random order."""

    def cluster_into_shards(members: pa.Table) -> pa.Table:
        members = members.sort_by("draw")
        points = graphs.normalize_vectors(members["vector"])
        size_ratio = len(points) / config.shard_size
        n_clusters = (
            1 if size_ratio <= 1 else math.ceil(1.25 * config.overlap * size_ratio)
        )
        centroids = graphs.fit_cluster_centres(points, n_clusters, threshold)
        rows, clusters = graphs.assign_clusters(
            points, centroids, config.overlap, reach=2.0
        )
        order = np.lexsort(
            [np.random.default_rng(len(rows)).random(len(rows)), clusters]
        )
        shards_per_cluster = -(-np.bincount(clusters) // config.shard_size)
        shards = clusters[order] + n_clusters * (
            np.arange(len(rows)) % shards_per_cluster[clusters[order]]
        )
        return members.take(rows[order]).append_column("shard", pa.array(shards))

    members = region_members.select("region", "part", "node", "draw", "vector")
    return members.groupBy("region", "part").applyInArrow(
        cluster_into_shards, f"{members.schema.toDDL()}, shard bigint"
    )


def _build_adjacency_lists(shards: DataFrame, config: GraphIndexConfig) -> DataFrame:
    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        points = graphs.normalize_vectors(shard["vector"]).astype(np.float32)
        neighbour_indices = graphs.robust_prune(points, config.degree, config.alpha)
        offsets = np.append(0, (neighbour_indices >= 0).sum(axis=1).cumsum())
        neighbours = pa.ListArray.from_arrays(
            offsets, shard["node"].to_numpy()[neighbour_indices[neighbour_indices >= 0]]
        )
        is_medoid = np.arange(len(points)) == graphs.find_medoid(points)
        columns = [shard["region"], shard["node"], neighbours, is_medoid]
        return pa.table(columns, ["region", "node", "neighbours", "is_medoid"])

    schema = "region bigint, node bigint, neighbours array<bigint>, is_medoid boolean"
    return shards.groupBy("region", "part", "shard").applyInArrow(
        build_shard_graph, schema
    )


def _search_tile(
    tile: pa.Table, parts: tuple, threshold: float, beam_width: int
) -> pa.Table:
    """Query the graph of a tile's high part with the points of its low part. The two parts may be the same."""
    query_rows, indexed_rows = (
        np.flatnonzero(tile["part"].to_numpy() == part.as_py()) for part in parts
    )
    points = graphs.normalize_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    ids = tile["node"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    if len(indexed_rows):
        graph, medoids = _build_graph(tile.take(indexed_rows))
        earlier_regions = _pad_lists(tile["earlier"])
        min_similarity = threshold - _TOLERANCE
        for queries, hits in graphs.range_search(
            points[indexed_rows],
            graph,
            medoids,
            points[query_rows],
            min_similarity,
            beam_width,
        ):
            left = query_rows[queries]
            right = indexed_rows[hits]
            left, right = left[left < right], right[left < right]
            # Count each pair only in its first shared region to avoid double counting.
            keep_mask = (
                graphs.paired_dot_products(points, left, points, right) >= threshold
            )
            for regions in earlier_regions.T:
                keep_mask &= ~(earlier_regions[right] == regions[left, None]).any(
                    axis=1
                )
            left, right = left[keep_mask], right[keep_mask]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = merge_components(roots, left, right)
    has_links = n_links > 0
    return pa.table(
        {
            "node": ids[has_links],
            "n_links": n_links[has_links],
            "root": ids[roots[has_links]],
        }
    )


def _build_graph(members: pa.Table) -> tuple[graphs.Graph, np.ndarray]:
    sources = pc.list_parent_indices(members["neighbours"]).to_numpy()
    targets = (
        pc.index_in(pc.list_flatten(members["neighbours"]), members["node"])
        .to_numpy()
        .astype(np.int64)
    )
    return graphs.Graph.undirected(len(members), sources, targets), np.flatnonzero(
        members["is_medoid"].to_numpy()
    )


def _pad_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Encode lists as a matrix of integer codes, padding each row with a sentinel unique to that row."""
    rows = pc.list_parent_indices(lists).to_numpy()
    columns = np.arange(len(rows)) - np.searchsorted(rows, rows)
    matrix = np.repeat(
        -1 - np.arange(len(lists))[:, None], columns.max(initial=-1) + 1, axis=1
    )
    matrix[rows, columns] = np.unique(
        pc.list_flatten(lists).to_numpy(), return_inverse=True
    )[1]
    return matrix
