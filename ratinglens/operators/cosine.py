"""Exact nearest neighbours by cosine distance, for any kind of item and feature."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.operators.kernels import DISTANCE_SCALE
from ratinglens.operators.ranking import number_rows, top_per_group
from ratinglens.operators.skew import fits_broadcast, skew_join
from ratinglens.operators.tiles import Matrix, TilingConfig, compute_dot_products
from ratinglens.sources.scratch import materialize, materialize_numeric


def cosine_distance(similarity: Column) -> Column:
    """Return ``1 - similarity``, rounded to six decimals to match the rounding used within tiles."""
    return F.floor((1.0 - similarity) * DISTANCE_SCALE + 0.5) / float(DISTANCE_SCALE)


def keep_nearest(pairs: DataFrame, k: int) -> DataFrame:
    """Rank each query's pairs by ``distance``, then ``item_id``, and keep the top ``k``."""
    return top_per_group(pairs, ["query_id"], ["distance", "item_id"], k)


@dataclass(frozen=True)
class VectorSpace:
    """A collection of non-negative sparse vectors.

    ``items`` has one row per vector, with a contiguous zero-based ``item_id`` that also serves as the
    tie-breaker, plus any metadata columns. ``cells`` has ``item_id, feature, value`` for the
    non-zero entries. Both are read several times, so they should be materialized.
    """

    items: DataFrame
    cells: DataFrame
    size: int
    tiling: TilingConfig = TilingConfig()

    @classmethod
    def from_cells(
        cls,
        cells: DataFrame,
        key_columns: Sequence[str],
        feature: Column,
        value: Column,
    ) -> "VectorSpace":
        """Build a vector space with item ids assigned in ``key_columns`` order. All-zero items are retained."""
        cells = materialize(
            cells.select(*key_columns, feature.alias("feature"), value.alias("value"))
        )
        items, size = number_rows(
            cells.select(*key_columns).distinct(), key_columns, "item_id"
        )
        indexed_cells = skew_join(
            cells.filter(F.col("value") > 0), items, list(key_columns)
        )
        return cls(
            items,
            materialize(indexed_cells.select("item_id", "feature", "value")),
            size,
        )

    @cached_property
    def n_cells(self) -> int:
        """The number of non-zero entries."""
        return self.cells.count()

    @property
    def norms(self) -> DataFrame:
        """The non-zero count and L2 norm of each vector, as ``item_id, n_features, norm``."""
        norm = F.sqrt(F.sum(F.col("value") * F.col("value")))
        return self.cells.groupBy("item_id").agg(
            F.count("*").alias("n_features"), norm.alias("norm")
        )

    @cached_property
    def lengths(self) -> DataFrame:
        """A materialized variant of :attr:`norms` with squared norms, as ``item_id, n_features, squares``."""
        squared_norm = F.sum(F.col("value") * F.col("value")).alias("squares")
        return materialize(
            self.cells.groupBy("item_id").agg(
                F.count("*").alias("n_features"), squared_norm
            )
        )

    @cached_property
    def unit_cells(self) -> DataFrame:
        """The cells with their L2-normalized value in a ``weight`` column."""
        return (
            self.cells
            if "weight" in self.cells.columns
            else self.divided_by(self.norms.select("item_id", "norm"))
        )

    def matrix(self, lengths: DataFrame | None = None) -> Matrix:
        """Return the unit vectors as a matrix operand. ``lengths`` may extend :attr:`lengths` with extra columns."""
        cells = self.cells.select("item_id", "feature", F.col("value").alias("weight"))
        return Matrix(
            cells,
            self.size,
            self.n_cells,
            (self.lengths if lengths is None else lengths).drop("n_features"),
        )

    def divided_by(self, norms: DataFrame) -> DataFrame:
        """Add ``weight = value / norm`` to the cells. ``norms`` has ``item_id, norm``; its other columns are kept."""
        return (
            self.per_item(self.cells, norms)
            .withColumn("weight", F.try_divide("value", "norm"))
            .drop("norm")
        )

    def per_item(
        self, df: DataFrame, item_stats: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a narrow table of per-item statistics to ``df`` on ``item_id``."""
        return skew_join(df, item_stats, "item_id", how, size_like=self.items)

    def cells_of(self, selected_items: DataFrame) -> DataFrame:
        """Return the materialized :attr:`unit_cells` for a subset of :attr:`items`."""
        cells = self.per_item(self.cells, selected_items.select("item_id"), "left_semi")
        return materialize(replace(self, cells=cells).unit_cells)

    def nearest(
        self, k: int, queries: DataFrame | None = None, within: str | None = None
    ) -> DataFrame:
        """Return ``query_id, item_id, distance, rank`` for each query's ``k`` nearest neighbours, excluding itself.

        ``queries`` holds distinct rows of :attr:`items` and defaults to all of them. Items that share no
        feature with a query are eligible at distance 1. ``within`` restricts neighbours to the query's
        group. It must name the leading key column, and the groups must not share features.
        """
        if k < 1:
            raise ValueError(f"A list needs room for at least one neighbour, not {k}.")
        scored_pairs = compute_dot_products(
            *self._operands(queries), k=k, tiling=self.tiling
        ).select("query_id", "item_id", cosine_distance(F.col("dot")).alias("distance"))
        # A pair can appear both scored and as padding, so keep 2k rows to get k distinct items.
        candidates = keep_nearest(
            scored_pairs.union(self._fillers(queries, k, within)), 2 * k
        )
        neighbours = keep_nearest(
            candidates.groupBy("query_id", "item_id").agg(
                F.min("distance").alias("distance")
            ),
            k,
        )
        if queries is not None:
            neighbours = neighbours.join(
                queries.select(F.col("item_id").alias("query_id")),
                "query_id",
                "left_semi",
            )
        return materialize_numeric(neighbours)

    def distances_from(self, query: DataFrame) -> DataFrame:
        """Return :attr:`items` with ``n_shared`` and ``distance`` relative to the single item in ``query``.

        The result is empty if ``query`` is empty or its vector is all zeros.
        """
        query_cells = self.cells_of(query).select(
            "feature", F.col("weight").alias("query_weight")
        )
        overlap = (
            skew_join(self.unit_cells, query_cells, "feature", keys_like=self.cells)
            .groupBy("item_id")
            .agg(
                F.count("*").alias("n_shared"),
                F.sum(F.col("weight") * F.col("query_weight")).alias("dot"),
            )
        )
        scored_items = self.items.join(overlap, "item_id", "left").fillna(
            0, ["n_shared", "dot"]
        )
        distances = scored_items.withColumn(
            "distance", cosine_distance(F.col("dot"))
        ).drop("dot")
        return distances.filter(F.lit(not query_cells.isEmpty()))

    def labelled(self, pairs: DataFrame, label: str, *query_columns: str) -> DataFrame:
        """Replace the ids in materialized, ranked pairs with ``query_<label>`` and ``<label>``."""
        query_label = f"query_{label}"
        queries = self.items.select(
            F.col("item_id").alias("query_id"),
            F.col(label).alias(query_label),
            *query_columns,
        )
        labelled_pairs = skew_join(
            pairs, self.items.select("item_id", label), "item_id"
        ).join(queries, "query_id")
        metric_columns = pairs.drop("query_id", "item_id", "rank").columns
        return labelled_pairs.select(
            *query_columns, query_label, "rank", label, *metric_columns
        )

    def _operands(self, queries: DataFrame | None) -> tuple[Matrix, Matrix | None]:
        """Return the item and query matrices. The latter is ``None`` if an all-pairs search is cheaper."""
        n_queries = self.size if queries is None else queries.count()
        items = self.matrix()
        # A symmetric search reuses each cell for both sides, which is cheaper when most items are queries.
        if 2 * n_queries >= self.size:
            return items, None
        query_cells = materialize(
            self.per_item(items.cells, queries.select("item_id"), "left_semi")
        )
        if fits_broadcast(query_cells):
            items = replace(
                items,
                cells=items.cells.join(
                    F.broadcast(query_cells.select("feature")), "feature", "left_semi"
                ),
            )
        return items, Matrix(query_cells, n_queries, query_cells.count(), items.lengths)

    def _fillers(
        self, queries: DataFrame | None, k: int, within: str | None
    ) -> DataFrame:
        """Pair each query with the ``k + 1`` lowest ids at distance 1, to pad results shorter than ``k``."""
        queries = self.items if queries is None else queries
        if within is None:
            id_ranges = queries.withColumns(
                {"first_id": F.lit(0), "last_id": F.lit(self.size - 1)}
            )
        else:
            group_bounds = self.items.groupBy(within).agg(
                F.min("item_id").alias("first_id"), F.max("item_id").alias("last_id")
            )
            id_ranges = skew_join(queries, group_bounds, within)
        first_id = F.col("first_id").cast("bigint")
        padding_ids = F.sequence(first_id, F.least(first_id + k, "last_id"))
        pairs = id_ranges.select(
            F.col("item_id").alias("query_id"), F.explode(padding_ids).alias("item_id")
        )
        return pairs.filter(F.col("query_id") != F.col("item_id")).withColumn(
            "distance", F.lit(1.0)
        )
