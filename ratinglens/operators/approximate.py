"""Approximate nearest-neighbour search, at a fraction of the cost of the exact search.

The returned distances are exact; only the choice of neighbours is approximate. Every search is audited
against the exact search on a sample of the items. If it misses the quality target, the sample also
determines a similarity threshold for recomputing neighbour lists. Only items at or below that threshold,
or with too few neighbours, fall back to the exact search.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import SEED
from ratinglens.functions.draws import draw, hash_to_fraction
from ratinglens.operators.cosine import VectorSpace, cosine_distance, keep_nearest
from ratinglens.operators.kernels import (
    cells_of,
    factorize,
    multiply_sparse,
    top_k_dense,
)
from ratinglens.operators.tiles import Matrix, TilingConfig, compute_dot_products
from ratinglens.session import limit_numpy_threads
from ratinglens.sources.scratch import materialize, materialize_numeric

# A search takes a vector space and a neighbour count, and returns distinct ``query_id, item_id, dot`` rows.
Search = Callable[[VectorSpace, int], DataFrame]

AUDIT_SAMPLE_SIZE = 300

# The audit must exceed its target by this many standard errors.
AUDIT_MARGIN = 3


def audited_nearest(
    space: VectorSpace,
    k: int,
    search: Search,
    quality: float,
    n_audited: int = AUDIT_SAMPLE_SIZE,
) -> DataFrame:
    """Approximate :meth:`VectorSpace.nearest`, reaching ``quality`` times its total cosine similarity."""
    pairs = search(space, k).select(
        "query_id", "item_id", cosine_distance(F.col("dot")).alias("distance")
    )
    candidates = materialize_numeric(keep_nearest(pairs, k))
    cosine_sum = F.round(F.sum(1 - F.col("distance")), 6)
    scores = candidates.groupBy("query_id").agg(
        cosine_sum.alias("guessed"), F.count("*").alias("length")
    )
    complete = materialize(scores.filter(F.col("length") == k).drop("length"))

    sample = materialize(
        complete.orderBy(hash_to_fraction(SEED + 1, "query_id"), "query_id").limit(
            n_audited
        )
    )
    exact_scores = (
        space.nearest(k, sample.select(F.col("query_id").alias("item_id")))
        .groupBy("query_id")
        .agg(cosine_sum)
    )
    threshold = _find_recompute_threshold(
        sample.join(exact_scores, "query_id").drop("query_id").collect(), quality
    )

    accepted_ids = complete.filter(F.col("guessed") > threshold).select("query_id")
    fallback_ids = materialize(
        space.items.select("item_id").join(
            accepted_ids.toDF("item_id"), "item_id", "left_anti"
        )
    )
    neighbours = candidates.join(accepted_ids, "query_id", "left_semi")
    return (
        neighbours
        if fallback_ids.isEmpty()
        else neighbours.unionByName(space.nearest(k, fallback_ids))
    )


def _find_recompute_threshold(
    audit_scores: list[tuple[float, float]], quality: float
) -> float:
    """Return the cosine sum up to which lists must be recomputed exactly to exceed ``quality`` by the audit margin.

    ``audit_scores`` holds each sampled item's approximate and exact sum. If it is empty, every list is recomputed.
    """
    if not audit_scores:
        return math.inf
    approx, exact = np.array(audit_scores).T
    for threshold in (-math.inf, *np.unique(approx).tolist()):
        margins = np.where(approx > threshold, approx, exact) - quality * exact
        if margins.mean() >= AUDIT_MARGIN * margins.std() / math.sqrt(len(margins)):
            return threshold
    return math.inf


def search_among_peers(
    space: VectorSpace, k: int, reach: int = 1, growth: float = 2.5, smallest: int = 256
) -> DataFrame:
    """Compare only vectors with similar feature counts. Suited to data where those counts are heavily skewed.

    Two vectors with ``m`` and ``n`` equal-weight entries have a cosine of at most ``sqrt(m / n)``, so a rare
    item's neighbours are seldom bestsellers. Items are bucketed into tiers whose feature counts grow by a
    factor of ``growth``, and tiers more than ``reach`` apart are never compared. This keeps the large
    bestseller vectors out of the many dot products in the long tail.
    """
    item_levels = space.lengths.withColumn(
        "level", F.floor(F.log(growth, "n_features")).cast("int")
    )
    level_sizes = (
        item_levels.groupBy("level").agg(F.count("*"), F.sum("n_features")).collect()
    )
    tiers = _merge_levels_into_tiers(
        {level: sizes for level, *sizes in level_sizes}, smallest, space.tiling
    )
    # Randomly assign each item to one of its tier's blocks.
    offsets = [0, *accumulate(tiers.values())]
    block_exprs, last_partners = [], []
    for tier, lowest_level in enumerate(tiers):
        n_blocks = offsets[tier + 1] - offsets[tier]
        block_exprs.append(
            F.when(
                F.col("level") >= lowest_level,
                offsets[tier] + draw(n_blocks, SEED, "item_id"),
            )
        )
        last_partners += [offsets[min(tier + reach + 1, len(tiers))] - 1] * n_blocks
    blocks = item_levels.select(
        "item_id", "squares", F.coalesce(*block_exprs).cast("int").alias("block")
    )
    return compute_dot_products(
        space.matrix(blocks), k=k, last_partners=last_partners, tiling=space.tiling
    )


def _merge_levels_into_tiers(
    level_sizes: dict[int, list[int]], smallest: int, tiling: TilingConfig
) -> dict[int, int]:
    """Merge levels, highest first, into tiers of at least ``smallest`` items.

    ``level_sizes`` holds each level's item and cell counts. Returns each tier's block count, keyed by its lowest level.
    """
    tiers, n_items, n_cells = {}, 0, 0
    for level in range(max(level_sizes, default=0), -1, -1):
        level_items, level_cells = level_sizes.get(level, (0, 0))
        n_items = n_items + level_items
        n_cells = n_cells + level_cells
        if n_items >= smallest or level == 0:
            tiers[level] = (
                max(
                    n_items // tiling.block_items,
                    min(3 * n_cells // tiling.tile_cells, n_items),
                )
                + 1
            )
            n_items = n_cells = 0
    return tiers


def search_sorted_windows(
    space: VectorSpace,
    k: int,
    orders: int = 6,
    window: int = 512,
    window_cells: int = 1_000_000,
) -> DataFrame:
    """Sort vectors by MinHash signatures and compare those in the same window. Suited to vectors with few features.

    A signature lists an item's features in weighted MinHash order, so similar items tend to share
    a prefix. Range partitions stay balanced however many items are alike. A vector that exceeds
    its share of ``window_cells`` is instead multiplied exactly with all others, in both
    directions, so it is a candidate for every neighbour list.
    """
    limit_numpy_threads(space.items.sparkSession)
    oversized = materialize(
        space.norms.filter(F.col("n_features") * window > window_cells).select(
            "item_id", "n_features"
        )
    )
    vectors = materialize(
        space.per_item(space.unit_cells, oversized, "left_anti")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("feature", "weight")).alias("cells"))
    )

    def build_minhash_key(cell: Column) -> Column:
        # A feature has the same hash in every vector, so the hash also serves as its ID.
        feature_hash = hash_to_fraction(SEED, "order", cell["feature"])
        return F.struct(
            F.try_divide(-F.log(feature_hash), cell["weight"] ** 2),
            feature_hash.alias("luck"),
        )

    signature = F.slice(
        F.sort_array(F.transform("cells", build_minhash_key))["luck"], 1, 4
    )
    replicated = vectors.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(orders)))
    )
    ordered = (
        replicated.withColumn("signature", signature)
        .orderBy("order", "signature", "item_id")
        .drop("signature")
    )
    candidates = ordered.mapInArrow(
        _build_window_search_task(k, window),
        "query_id bigint, item_id bigint, dot double",
    )
    n_oversized, n_cells = oversized.agg(F.count("*"), F.sum("n_features")).first()
    if n_oversized:
        matrices = Matrix(space.cells_of(oversized), n_oversized, n_cells), Matrix(
            space.unit_cells, space.size, space.n_cells
        )
        for items, queries in (matrices, matrices[::-1]):
            candidates = candidates.union(
                compute_dot_products(items, queries, k=k, tiling=space.tiling)
            )
    return candidates.groupBy("query_id", "item_id").agg(F.max("dot").alias("dot"))


def _build_window_search_task(
    k: int, window: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search_windows(batches):
        for batch in batches:
            order_starts = np.flatnonzero(np.diff(batch["order"].to_numpy())) + 1
            boundaries = np.union1d(
                np.arange(0, len(batch), window), [*order_starts, len(batch)]
            )
            for start, end in zip(boundaries, boundaries[1:]):
                rows = batch.slice(start, end - start)
                flat = rows["cells"].flatten()
                lengths = rows["cells"].value_lengths().to_numpy()
                item_ids = np.repeat(rows["item_id"].to_numpy(), lengths)
                cells = cells_of(
                    item_ids,
                    factorize(flat.field("feature")),
                    flat.field("weight").to_numpy(),
                )
                cosines = multiply_sparse(cells, cells, full=True).values
                queries, items = top_k_dense(cosines, k + 1)
                queries, items = queries[queries != items], items[queries != items]
                yield pa.record_batch(
                    {
                        "query_id": cells.ids[queries],
                        "item_id": cells.ids[items],
                        "dot": cosines[queries, items],
                    }
                )

    return search_windows
