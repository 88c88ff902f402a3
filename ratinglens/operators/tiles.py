"""Exact dot products of sparse vectors using tiled matrix multiplication.

A self-join on feature would produce a row for every pair of titles of every reader. Instead, items
are partitioned into blocks, and each pair of blocks forms a *tile*. A task sums a tile's products
in NumPy and emits only the requested results.

* A feature shared by many items is distributed across the tiles by block.
* Blocks are sized by cell count, so a task holds a whole tile and can discard most of its sums.
* An item that exceeds the block cell limit gets its own block. Only its tiles, which have a
  single row of sums, are sharded by feature and merged afterwards.
* With more than a few blocks, a feature is sent as one packed row to each tile it contributes
  products to, so its row count never exceeds its number of item pairs.

The tile count grows quadratically with the block count, and each tile emits its own results. Tiling
is therefore used for small matrices and those with a feature that is too large for one task or is not
an integer. All others are multiplied in :mod:`~ratinglens.operators.stripes`.

Cells have the columns ``item_id`` (non-negative), ``feature`` and a positive ``weight``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.defaults import SEED
from ratinglens.functions.draws import draw
from ratinglens.functions.vectors import get_element_at
from ratinglens.operators.kernels import (
    cells_of,
    factorize,
    multiply_sparse,
    nearest,
    find_nonzero,
    get_values_at,
)
from ratinglens.operators.ranking import number_rows
from ratinglens.operators.skew import fits_broadcast, skew_join
from ratinglens.operators.stripes import (
    PRODUCT_SCHEMA,
    Overlap,
    merge_shards,
    compute_striped_products,
)
from ratinglens.session import limit_numpy_threads, get_shuffle_partitions
from ratinglens.sources.scratch import materialize

# Target number of a feature's blocks that one task pairs with all of that feature's blocks.
_PAIRING_BATCH_SIZE = 64

# A sampled load must exceed the tile limit by this factor, so sampling noise does not shard normal tiles.
_SAMPLING_MARGIN = 1.25


@dataclass(frozen=True)
class TilingConfig:
    """Per-task size limits. These affect performance, never the result."""

    # Maximum items per block; a tile has at most this number squared of dot products.
    block_items: int = 2048
    # Maximum cells per tile; a block has at most half as many. A stripe has about twice as many products.
    tile_cells: int = 4_000_000
    # Up to this replication factor, sending a cell to all its tiles is cheaper than finding which need it.
    few_copies: int = 4


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix stored as cells, with upper bounds on its item and cell counts.

    ``lengths`` is a materialized table of squared norms (``item_id, squares``). If it is given, the weights have
    not yet been divided by ``sqrt(squares)``; raw ratings take far fewer bytes to shuffle than normalised weights.
    """

    cells: DataFrame
    n_items: int
    n_cells: int
    lengths: DataFrame | None = None

    def with_lengths(self) -> DataFrame:
        """Return the cells with ``squares`` and any other columns of ``lengths``."""
        if self.lengths is None:
            return self.cells.withColumn("squares", F.lit(1.0))
        return skew_join(self.cells, self.lengths, "item_id")

    def for_stripes(self) -> tuple[DataFrame, Broadcast | None]:
        """Return the cells as in :meth:`with_lengths`, but broadcast the ids and norms separately if they fit.

        Otherwise an item's norm is repeated in every pack sent from any partition to any stripe.
        """
        if self.lengths is None or not fits_broadcast(self.lengths):
            return self.with_lengths(), None
        norms = (
            self.lengths.select("item_id", F.sqrt("squares"))
            .toArrow()
            .sort_by("item_id")
        )
        broadcast_norms = self.cells.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in norms.columns]
        )
        return self.with_lengths().withColumn("squares", F.lit(1.0)), broadcast_norms

    def scaled(self) -> "Matrix":
        """Return the matrix with any pending normalisation applied to its weights."""
        if self.lengths is None:
            return self
        cells = self.with_lengths().withColumn(
            "weight", F.try_divide("weight", F.sqrt("squares"))
        )
        return Matrix(cells, self.n_items, self.n_cells)


def compute_dot_products(
    items: Matrix,
    queries: Matrix | None = None,
    *,
    k: int | None = None,
    at_least: float = 0.0,
    count_shared: bool = False,
    last_partners: Sequence[int] = (),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``query_id, item_id, dot`` for pairs of distinct items that share a feature.

    Without ``queries``, every item is a query. Only products of ``at_least`` or more are returned.
    With ``k``, the vectors must have unit length, and the result may omit any item outside a query's
    ``k`` nearest neighbours. ``count_shared`` adds ``n_shared``, the number of shared features.

    ``last_partners`` restricts the product to a band. The cells or their lengths must then have a
    ``block`` column, and block ``b`` is only paired with blocks up to ``last_partners[b]``.
    """
    limit_numpy_threads(items.cells.sparkSession)
    n_cells = items.n_cells + (queries.n_cells if queries else 0)
    n_items = items.n_items + (queries.n_items if queries else 0)
    is_small = n_items <= tiling.block_items and 2 * n_cells <= tiling.tile_cells
    if not is_small and dict(items.cells.dtypes)["feature"] in ("int", "bigint"):
        # A feature has at most one cell per item, so large features missed by this sample still fit in a task.
        sampling_factor = (
            min(
                n_cells // tiling.tile_cells + 1, tiling.tile_cells // (2 * n_items + 1)
            )
            if k
            else 1
        )
        overlap = Overlap.of(
            _with_role_flags(items.cells, queries and queries.cells),
            max(sampling_factor, 1),
        )
        if 2 * overlap.widest <= tiling.tile_cells:
            item_cells, item_norms = items.for_stripes()
            query_cells, query_norms = (
                queries.for_stripes() if queries else (None, item_norms)
            )
            cells = _with_role_flags(item_cells, query_cells)
            norms = (query_norms, item_norms)
            cells = cells if last_partners else cells.withColumn("block", F.lit(0))
            symmetric = queries is None and not k
            products_per_task = 2 * tiling.tile_cells
            products = compute_striped_products(
                cells,
                overlap,
                k,
                at_least,
                last_partners,
                products_per_task,
                symmetric,
                norms,
            )
            return products if count_shared else products.drop("n_shared")

    items = items.scaled()
    queries = queries and queries.scaled()
    if last_partners:
        grid, block_cells, n_copies = _partition_banded(items, last_partners)
    else:
        grid, block_cells, n_copies = (
            _partition_triangular(items, tiling)
            if queries is None
            else _partition_rectangular(items, queries, tiling)
        )
    if n_copies <= tiling.few_copies * n_cells:
        tiles = grid.in_tiles(block_cells.withColumn("partners", grid.all_partners()))
    else:
        tiles = grid.packed_in_tiles(block_cells)

    task = _make_tile_task(grid.symmetric, k, at_least, count_shared)
    oversized_tiles = (
        _find_oversized_tiles(tiles, tiling) if n_cells > tiling.tile_cells else None
    )
    if oversized_tiles is None:
        products = (
            grid.dealt_out(tiles).groupBy("tile").applyInArrow(task, PRODUCT_SCHEMA)
        )
    else:
        shards = (
            grid.in_shards(tiles, oversized_tiles)
            .groupBy("tile")
            .applyInArrow(task, PRODUCT_SCHEMA)
        )
        products = merge_shards(shards, at_least)
    return products if count_shared else products.drop("n_shared")


def _with_role_flags(items: DataFrame, queries: DataFrame | None) -> DataFrame:
    """Union the item and query cells, adding ``is_query`` and ``is_item`` flags."""
    cells = items.withColumns(
        {"is_query": F.lit(queries is None), "is_item": F.lit(True)}
    )
    if queries is None:
        return cells
    query_cells = queries.withColumns(
        {"is_query": F.lit(True), "is_item": F.lit(False)}
    )
    return cells.unionByName(query_cells, allowMissingColumns=True)


@dataclass(frozen=True)
class _TileGrid:
    """Assigns tile ids. A single id, rather than a pair of blocks, lets Spark group tiles by radix sort.

    A symmetric grid covers one triangle of the item block pairs. Otherwise the queries have separate
    blocks with negative ids.
    """

    n_query_blocks: int
    n_item_blocks: int
    symmetric: bool
    last_partners: Sequence[int] = ()

    @property
    def size(self) -> int:
        return self.n_query_blocks * self.n_item_blocks

    def all_partners(self) -> Column:
        item_blocks = F.sequence(F.lit(0), F.lit(self.n_item_blocks - 1))
        query_blocks = (
            item_blocks
            if self.symmetric
            else F.sequence(F.lit(-self.n_query_blocks), F.lit(-1))
        )
        return F.when(F.col("block") < 0, item_blocks).otherwise(query_blocks)

    def in_tiles(self, cells: DataFrame) -> DataFrame:
        """Replicate each cell once per partner block. ``side`` is -1 for rows, 1 for columns and 0 for both."""
        side = F.signum(F.col("block") - F.col("partner")).cast("tinyint")
        replicated_df = self._numbered(
            cells.withColumn("partner", F.explode("partners"))
        )
        return replicated_df.select(
            "tile", side.alias("side"), "item_id", "feature", "weight"
        )

    def packed_in_tiles(self, cells: DataFrame) -> DataFrame:
        """Return one row per feature and tile it contributes to, with ``side``, ``item_id`` and ``weight`` arrays."""
        n_buckets = F.ceil(
            F.count("*").over(Window.partitionBy("feature")) / _PAIRING_BATCH_SIZE
        )
        packs = cells.groupBy("feature", "block").agg(
            F.collect_list(F.struct("item_id", "weight")).alias("cells")
        )
        packs = materialize(packs.withColumn("n_parts", n_buckets))
        row_packs = packs.withColumn("part", F.pmod(F.xxhash64("block"), "n_parts"))
        salt = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
        column_packs = packs.select(
            "feature",
            F.col("block").alias("partner"),
            F.col("cells").alias("others"),
            salt,
        )

        block = F.col("block")
        partner = F.col("partner")
        n_cells = F.size("cells")
        in_triangle = (block < partner) | (block == partner) & (n_cells > 1)
        pair_filter = in_triangle if self.symmetric else (block < 0) & (partner >= 0)
        combined_cells = F.when(block == partner, F.col("cells")).otherwise(
            F.concat("cells", "others")
        )
        off_diagonal_sides = F.concat(
            F.array_repeat(F.lit(-1), n_cells),
            F.array_repeat(F.lit(1), F.size("others")),
        )
        sides = F.when(block == partner, F.array_repeat(F.lit(0), n_cells)).otherwise(
            off_diagonal_sides
        )
        block_pairs = self._numbered(
            row_packs.join(column_packs.hint("merge"), ["feature", "part"]).filter(
                pair_filter
            )
        )
        packed_df = block_pairs.select(
            "tile",
            sides.cast("array<tinyint>").alias("side"),
            combined_cells.alias("both"),
            "feature",
        )
        return packed_df.select(
            "tile", "side", "both.item_id", "feature", "both.weight"
        )

    def _numbered(self, pairs: DataFrame) -> DataFrame:
        """Add the ``tile`` id for each ``block`` and ``partner``, dropping rows outside the band if one is set."""
        low, high = (
            bound_fn("block", "partner").cast("bigint")
            for bound_fn in (F.least, F.greatest)
        )
        tile = (
            F.shiftright(high * (high + 1), 1) + low
            if self.symmetric
            else (-1 - low) * self.n_item_blocks + high
        )
        if self.last_partners:
            pairs = pairs.filter(high <= get_element_at(self.last_partners, low))
        return pairs.withColumn("tile", tile)

    def dealt_out(self, tiles: DataFrame) -> DataFrame:
        """Partition small grids round-robin by tile, since hash partitioning is only balanced with many tiles."""
        n_partitions = get_shuffle_partitions(tiles.sparkSession)
        if self.size > 100 * n_partitions:
            return tiles
        return tiles.withColumn("tile", F.col("tile").cast("int")).repartitionById(
            min(self.size, n_partitions), "tile"
        )

    def in_shards(self, tiles: DataFrame, oversized_tiles: DataFrame) -> DataFrame:
        """Shard oversized tiles by feature, giving each shard a unique negative tile id."""
        shard_id = (
            -1 - F.col("tile") - self.size * F.pmod(F.xxhash64("feature"), "n_shards")
        )
        shards = skew_join(tiles, oversized_tiles, "tile", "left").withColumn(
            "tile", F.coalesce(shard_id, "tile")
        )
        # Shards are large, so use enough partitions that they rarely share one.
        spark = tiles.sparkSession
        n_partitions = max(
            get_shuffle_partitions(spark), 8 * spark.sparkContext.defaultParallelism
        )
        return shards.drop("n_shards").repartition(n_partitions, "tile")


class _BlockPartitioning(NamedTuple):
    """A tile grid, cells with their ``block``, and the row count if each cell were replicated to all its tiles."""

    grid: _TileGrid
    cells: DataFrame
    n_copies: int


def _partition_triangular(items: Matrix, tiling: TilingConfig) -> _BlockPartitioning:
    """Partition items into blocks within the size limits. Small matrices are split by id, about one tile per core."""
    if 2 * items.n_cells > tiling.tile_cells:
        cells, n_blocks = _assign_blocks_by_size(items, tiling)
        return _BlockPartitioning(
            _TileGrid(n_blocks, n_blocks, symmetric=True),
            cells,
            items.n_cells * n_blocks,
        )
    cores = items.cells.sparkSession.sparkContext.defaultParallelism
    target_blocks = max(3, math.isqrt(2 * cores) - 1)
    n_blocks = max(
        1,
        min(target_blocks, items.n_items),
        math.ceil(items.n_items / tiling.block_items),
    )
    block = F.col("item_id") % n_blocks
    return _BlockPartitioning(
        _TileGrid(n_blocks, n_blocks, symmetric=True),
        _assign_blocks(items, block),
        items.n_cells * n_blocks,
    )


def _partition_rectangular(
    items: Matrix, queries: Matrix, tiling: TilingConfig
) -> _BlockPartitioning:
    item_grid, item_cells, _ = _partition_triangular(items, tiling)
    if 2 * queries.n_cells > tiling.tile_cells:
        query_cells, n_blocks = _assign_blocks_by_size(queries, tiling)
    else:
        n_blocks = queries.n_items // tiling.block_items + 1
        query_cells = _assign_blocks(queries, draw(n_blocks, SEED, "item_id"))
    grid = _TileGrid(n_blocks, item_grid.n_item_blocks, symmetric=False)
    query_cells = query_cells.withColumn("block", -1 - F.col("block"))
    n_copies = (
        items.n_cells * grid.n_query_blocks + queries.n_cells * grid.n_item_blocks
    )
    return _BlockPartitioning(grid, item_cells.union(query_cells), n_copies)


def _partition_banded(
    items: Matrix, last_partners: Sequence[int]
) -> _BlockPartitioning:
    grid = _TileGrid(
        len(last_partners),
        len(last_partners),
        symmetric=True,
        last_partners=last_partners,
    )
    half_width = max(band_end - block for block, band_end in enumerate(last_partners))
    return _BlockPartitioning(
        grid,
        _assign_blocks(items, F.col("block")),
        items.n_cells * (2 * half_width + 1),
    )


def _assign_blocks(matrix: Matrix, block: Column) -> DataFrame:
    return matrix.cells.select(
        "item_id", "feature", "weight", block.cast("int").alias("block")
    )


def _assign_blocks_by_size(
    matrix: Matrix, tiling: TilingConfig
) -> tuple[DataFrame, int]:
    """Return the cells with a ``block`` column, and the number of blocks.

    Items are bucketed into size classes by cell count. A block of class ``c`` holds up to
    ``block_items // 2 ** c`` items, so two blocks fit in a tile unless one is a single oversized item.
    """
    capacities = [
        tiling.block_items >> size_class
        for size_class in range(tiling.block_items.bit_length())
    ]
    oversized_capacities = F.filter(
        F.lit(capacities[:-1] or [0]),
        lambda n_items: 2 * n_items * F.col("count") > tiling.tile_cells,
    )
    item_classes = materialize(
        matrix.cells.groupBy("item_id")
        .count()
        .select("item_id", F.size(oversized_capacities).alias("class"))
    )
    class_counts = dict(item_classes.groupBy("class").count().collect())
    sizes = [class_counts.get(size_class, 0) for size_class in range(len(capacities))]
    n_blocks = [math.ceil(size / capacity) for size, capacity in zip(sizes, capacities)]
    item_offset, block_offset, capacity = (
        get_element_at(values, F.col("class"))
        for values in (
            accumulate(sizes, initial=0),
            accumulate(n_blocks, initial=0),
            capacities,
        )
    )
    block = block_offset + F.floor((F.col("place") - item_offset) / capacity)
    blocks = number_rows(item_classes, ["class", "item_id"], "place").rows.select(
        "item_id", block.alias("block")
    )
    cells = skew_join(matrix.cells, blocks, "item_id")
    return _assign_blocks(replace(matrix, cells=cells), F.col("block")), max(
        sum(n_blocks), 1
    )


def _find_oversized_tiles(tiles: DataFrame, tiling: TilingConfig) -> DataFrame | None:
    """Return ``tile, n_shards`` for the tiles that need sharding, or None if there are none.

    A feature contributes at most two blocks of cells to a tile, so sampling features estimates its load well.
    """
    sampling_factor = tiling.tile_cells // (50 * tiling.block_items) + 1
    sample = tiles.filter(draw(sampling_factor, SEED, "feature") == 0)
    n_cells = (
        F.size("side") if dict(tiles.dtypes)["side"].startswith("array") else F.lit(1)
    )
    loads = sample.groupBy("tile").agg(
        (F.sum(n_cells) * sampling_factor / tiling.tile_cells).alias("load")
    )
    oversized_tiles = loads.filter(F.col("load") > _SAMPLING_MARGIN)
    shard_counts = materialize(
        oversized_tiles.select("tile", F.ceil("load").alias("n_shards"))
    )
    return None if shard_counts.isEmpty() else shard_counts


def _make_tile_task(
    symmetric: bool, k: int | None, at_least: float, count_shared: bool
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Build the Arrow UDF that computes the dot products for one tile or tile shard."""
    schema = pa.schema(
        {"query_id": "int64", "item_id": "int64", "dot": "float64", "n_shared": "int64"}
    )

    def multiply_tile(key, tile):
        is_unsharded = key[0].as_py() >= 0
        threshold = at_least if is_unsharded else 0.0
        columns = [tile[name] for name in ("side", "item_id", "weight")]
        feature = factorize(tile["feature"].combine_chunks())
        if pa.types.is_list(tile["side"].type):
            feature = np.repeat(feature, pc.list_value_length(tile["side"]).to_numpy())
            columns = map(pc.list_flatten, columns)
        side, item_id, weight = (column.to_numpy() for column in columns)
        if side.min() > 0 or side.max() < 0:
            return schema.empty_table()
        left, right = (
            cells_of(item_id[mask], feature[mask], weight[mask])
            for mask in (side <= 0, side >= 0)
        )
        sums = multiply_sparse(left, right)
        width = len(right.ids)
        if count_shared:
            counts = multiply_sparse(
                *(
                    cells._replace(weight=np.ones(len(cells.weight)))
                    for cells in (left, right)
                )
            )

        results = []
        # An off-diagonal tile in a symmetric grid also emits the results for its transpose.
        for axis in (0, 1) if symmetric and side.any() else (0,):
            if k and is_unsharded:
                # Take k + 1 because a query may match itself.
                rows, columns = nearest(sums, width, k + 1, axis)
            else:
                rows, columns = find_nonzero(sums, width, threshold)
            ids = (left.ids[rows], right.ids[columns])
            dots = get_values_at(sums, width, rows, columns)
            n_shared = (
                get_values_at(counts, width, rows, columns)
                if count_shared
                else np.zeros(len(dots))
            )
            pair_mask = (ids[0] != ids[1]) & (dots >= threshold)
            result = (ids[axis], ids[1 - axis], dots, n_shared)
            results.append(
                pa.table([column[pair_mask] for column in result], schema=schema)
            )
        return pa.concat_tables(results)

    return multiply_tile
