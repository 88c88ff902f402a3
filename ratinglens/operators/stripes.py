"""Exact sparse matrix dot products, partitioned into *stripes* of queries.

A feature's cells are sent once to each stripe containing a query with that feature. This never exceeds
the feature's pair count, so shuffle size scales with the overlap rather than quadratically with the
items. Each task computes all products for its queries (Gustavson, TOMS 1978) and emits only final results.

A query that exceeds a stripe's product limit is sharded by feature, and the partial sums are merged
afterwards. Like the kernels, this module is pickled by value and shipped with the tasks that use it.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.defaults import SEED
from ratinglens.functions.draws import draw
from ratinglens.operators.kernels import (
    SparseVectors,
    iter_groups,
    top_k_sparse,
    stable_argsort,
    concat_ranges,
    iter_row_products,
    find_run_starts,
)
from ratinglens.operators.packs import Columns, in_packs, pack, unpack, unpack_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_SCHEMA = "query_id bigint, item_id bigint, dot double, n_shared bigint"

# A query is hot, and gets dedicated stripes, above this fraction of a shared stripe's capacity.
_BUSY_SHARE = 1 / 8

# Use several stripes per core to balance uneven task durations.
_STRIPES_PER_CORE = 4

# Minimum cells or products per task when splitting work only to use idle cores.
_LEAST_PER_TASK = 100_000


class _StripeLayout(NamedTuple):
    """Maps queries to ``n_common`` shared stripes by id, followed by ``n_shards`` stripes per sorted ``busy`` id."""

    n_common: int
    busy: np.ndarray
    n_shards: np.ndarray

    @property
    def is_whole(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.n_common, bool), np.repeat(self.n_shards == 1, self.n_shards)]
        )

    def of(self, item_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        stripes = item_ids % self.n_common
        is_hot = np.isin(item_ids, self.busy)
        hot_idx = np.searchsorted(self.busy, item_ids[is_hot])
        shard_offsets = np.cumsum(self.n_shards) - self.n_shards
        stripes[is_hot] = (
            self.n_common
            + shard_offsets[hot_idx]
            + features[is_hot] % self.n_shards[hot_idx]
        )
        return stripes


class Overlap(NamedTuple):
    """Cells (``item_id, feature, is_query, is_item``) with their count, product count and max cells per feature."""

    cells: DataFrame
    n_cells: int
    n_products: float
    widest: int

    @classmethod
    def of(cls, cells: DataFrame, sampling_factor: int = 1) -> "Overlap":
        """Compute the statistics from one in ``sampling_factor`` features. They are only used to size tasks."""
        sample = (
            cells.filter(draw(sampling_factor, SEED + 2, "feature") == 0)
            if sampling_factor > 1
            else cells
        )
        n_products = F.count_if("is_query").cast("double") * F.count_if("is_item")
        feature_stats = sample.groupBy("feature").agg(
            F.count("*").alias("n_cells"), n_products.alias("n_products")
        )
        totals = feature_stats.agg(
            F.sum("n_cells") * sampling_factor,
            F.sum("n_products") * sampling_factor,
            F.max("n_cells"),
        ).first()
        return cls(cells, *(total or 0 for total in totals))


def compute_striped_products(
    cells: DataFrame,
    overlap: Overlap,
    k: int | None,
    at_least: float,
    last_partners: Sequence[int],
    at_once: int,
    symmetric: bool,
    norms: Sequence[Broadcast | None],
) -> DataFrame:
    """Compute dot products as :data:`PRODUCT_SCHEMA` rows, with about ``at_once`` products per task.

    ``cells`` has the rows of ``overlap`` plus ``block``, ``weight`` and ``squares``; each weight is divided
    by ``sqrt(squares)``. Features must be integers. If the result is ``symmetric``, each query is paired
    only with higher item ids, and each pair is then returned in both directions.

    ``norms`` holds optional broadcasts, for queries and items, of sorted ids and additional weight divisors.
    """
    cores = cells.sparkSession.sparkContext.defaultParallelism
    balanced_size = max(
        overlap.n_products / (_STRIPES_PER_CORE * cores), _LEAST_PER_TASK
    )
    layout = _plan_stripes(overlap, min(at_once, balanced_size))
    band_ends = np.array(last_partners or [0])
    n_partitions = max(
        8 * overlap.n_cells // at_once + 1,
        min(cores, overlap.n_cells // _LEAST_PER_TASK),
    )
    input_df = cells.select(
        "item_id", "feature", "weight", "squares", "block", "is_query", "is_item"
    )
    products = (
        in_packs(input_df, draw(n_partitions, SEED, "feature"))
        .repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            _make_scatter_task(layout, band_ends, symmetric), "stripe int, pack binary"
        )
        .repartitionById(
            min(len(layout.is_whole), int(overlap.n_products // _LEAST_PER_TASK) + 1),
            "stripe",
        )
        .groupBy("stripe")
        .applyInArrow(
            _make_stripe_task(
                layout.is_whole, band_ends, k, at_least, symmetric, norms
            ),
            PRODUCT_SCHEMA,
        )
    )
    products = products if layout.is_whole.all() else merge_shards(products, at_least)
    if not symmetric:
        return products
    swapped_pair = F.struct(
        F.col("item_id").alias("query_id"), F.col("query_id").alias("item_id")
    )
    return products.select(
        F.inline(F.array(F.struct("query_id", "item_id"), swapped_pair)),
        "dot",
        "n_shared",
    )


def merge_shards(products: DataFrame, at_least: float) -> DataFrame:
    """Sum the partial products for each pair and keep totals of ``at_least`` or more."""
    sums = (F.sum(name).alias(name) for name in ("dot", "n_shared"))
    return (
        products.groupBy("query_id", "item_id")
        .agg(*sums)
        .filter(F.col("dot") >= at_least)
    )


def _plan_stripes(overlap: Overlap, size: float) -> _StripeLayout:
    """Plan stripes of about ``size`` products. Features are sampled to find hot queries; results are unaffected."""
    sampling_factor = int(size // _LEAST_PER_TASK) + 1
    sample = overlap.cells.filter(draw(sampling_factor, SEED + 1, "feature") == 0)
    query_cells = sample.withColumn(
        "fan", F.count_if("is_item").over(Window.partitionBy("feature"))
    ).filter("is_query")
    loads = query_cells.groupBy("item_id").agg(
        (F.sum("fan") * sampling_factor / size).alias("load")
    )
    total_load = overlap.n_products / size
    hot_queries = loads.filter(F.col("load") > _BUSY_SHARE).orderBy(
        F.desc("load"), "item_id"
    )
    hot_loads = (
        dict(sorted(hot_queries.take(math.ceil(total_load / _BUSY_SHARE))))
        if total_load > 1
        else {}
    )
    n_common = max(
        1, math.ceil(total_load - sum(hot_loads.values())), math.ceil(total_load / 2)
    )
    return _StripeLayout(
        n_common,
        np.array(list(hot_loads), np.int64),
        np.ceil(list(hot_loads.values())).astype(np.int64),
    )


def _make_scatter_task(
    layout: _StripeLayout, band_ends: np.ndarray, symmetric: bool
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Build the Arrow UDF that packs each stripe's query cells with the item cells that share their features."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = unpack_rows(pa.Table.from_batches(batches)["pack"])
        item_order = stable_argsort(columns[0])
        item_id, feature, weight, squares, block, is_query, is_item = columns = [
            column[item_order] for column in columns
        ]
        unique_features, feature = np.unique(feature, return_inverse=True)
        item_idx = np.flatnonzero(is_item)
        item_idx, item_counts = item_idx[
            stable_argsort(feature[item_idx])
        ], np.bincount(feature[item_idx], minlength=len(unique_features))
        offsets = np.cumsum(item_counts) - item_counts

        def encode_side(cell_idx: np.ndarray, features: np.ndarray) -> Columns:
            run_starts = find_run_starts(item_id[cell_idx])
            first_idx = cell_idx[run_starts]
            run_lengths = np.diff(run_starts, append=len(cell_idx))
            return (
                np.diff(item_id[first_idx], prepend=0),
                run_lengths,
                squares[first_idx],
                block[first_idx],
                features,
                weight[cell_idx],
            )

        all_query_idx = np.flatnonzero(
            (is_query > 0) & (item_counts[feature] > is_item)
        )
        for stripe, query_idx in iter_groups(
            layout.of(item_id[all_query_idx], feature[all_query_idx]), all_query_idx
        ):
            shared_features, first_occurrences, query_features = np.unique(
                feature[query_idx], return_index=True, return_inverse=True
            )
            candidate_idx = item_idx[
                concat_ranges(offsets[shared_features], item_counts[shared_features])
            ]
            features = np.repeat(
                np.arange(len(shared_features)), item_counts[shared_features]
            )
            if symmetric:
                is_above_diagonal = (
                    candidate_idx > query_idx[first_occurrences][features]
                )
                candidate_idx, features = (
                    candidate_idx[is_above_diagonal],
                    features[is_above_diagonal],
                )
            if len(band_ends) > 1:
                min_block = np.full(len(shared_features), len(band_ends))
                max_band_end = np.zeros(len(shared_features), np.int64)
                np.minimum.at(min_block, query_features, block[query_idx])
                np.maximum.at(max_band_end, query_features, band_ends[block[query_idx]])
                in_band = (block[candidate_idx] <= max_band_end[features]) & (
                    band_ends[block[candidate_idx]] >= min_block[features]
                )
                candidate_idx, features = candidate_idx[in_band], features[in_band]
            order = stable_argsort(candidate_idx)
            packed = pack(
                *encode_side(query_idx, query_features),
                *encode_side(candidate_idx[order], features[order]),
            )
            yield pa.record_batch(
                {"stripe": pa.array([stripe], pa.int32()), "pack": [packed]}
            )

    return scatter


def _unpack_sides(packs: pa.ChunkedArray) -> Iterator[tuple[SparseVectors, np.ndarray]]:
    """Yield a stripe's query vectors and then its candidate vectors, each with their block ids."""
    sides, n_features = ([], []), 0
    for columns in map(unpack, packs):
        for chunks, (id_deltas, run_lengths, squares, blocks, features, weights) in zip(
            sides, (columns[:6], columns[6:])
        ):
            weights = weights / np.repeat(np.sqrt(squares), run_lengths)
            chunks.append(
                (
                    np.cumsum(id_deltas),
                    run_lengths,
                    blocks,
                    (features + n_features).astype(np.int32),
                    weights,
                )
            )
        n_features += columns[4].max() + 1
    for chunks in sides:
        ids, run_lengths, blocks, features, weights = map(np.concatenate, zip(*chunks))
        chunks.clear()
        order = stable_argsort(ids)
        run_starts = find_run_starts(ids[order])
        rows = np.empty(len(ids), np.int32)
        rows[order] = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(ids))
        )
        yield SparseVectors(
            ids[order[run_starts]], np.repeat(rows, run_lengths), features, weights
        ), blocks[order[run_starts]]


def _normalise_weights(cells: SparseVectors, norms: Broadcast | None) -> SparseVectors:
    """Divide each weight by its item's norm, if ``norms`` is provided."""
    if norms is None:
        return cells
    ids, divisors = norms.value
    return cells._replace(
        weight=cells.weight / divisors[np.searchsorted(ids, cells.ids)][cells.row]
    )


def _make_stripe_task(
    is_unsharded: np.ndarray,
    band_ends: np.ndarray,
    k: int | None,
    at_least: float,
    symmetric: bool,
    norms: Sequence[Broadcast | None],
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build the Arrow UDF that computes the dot products for one stripe or query shard."""
    schema = pa.schema(
        {"query_id": "int64", "item_id": "int64", "dot": "float64", "n_shared": "int64"}
    )

    def multiply_stripe(key, stripe):
        (left, left_blocks), (right, right_blocks) = _unpack_sides(stripe["pack"])
        left, right = map(_normalise_weights, (left, right), norms)
        results = [schema.empty_table()]
        for rows, columns, dots, n_shared in iter_row_products(left, right):
            pair_mask = (np.less if symmetric else np.not_equal)(
                left.ids[rows], right.ids[columns]
            )
            if len(band_ends) > 1:
                query_block = left_blocks[rows]
                item_block = right_blocks[columns]
                pair_mask &= (item_block <= band_ends[query_block]) & (
                    query_block <= band_ends[item_block]
                )
            pair_idx = np.flatnonzero(pair_mask)
            if is_unsharded[key[0].as_py()]:
                pair_idx = pair_idx[dots[pair_idx] >= at_least]
                pair_idx = (
                    pair_idx[top_k_sparse(rows[pair_idx], dots[pair_idx], k)]
                    if k
                    else pair_idx
                )
            result = [
                left.ids[rows[pair_idx]],
                right.ids[columns[pair_idx]],
                dots[pair_idx],
                n_shared[pair_idx],
            ]
            results.append(pa.table(result, schema=schema))
        return pa.concat_tables(results).combine_chunks()

    return multiply_stripe
