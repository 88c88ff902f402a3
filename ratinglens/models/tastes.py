"""Latent factor model: a truncated singular value decomposition of the title-by-reader matrix.

The factors are computed by subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass runs two
aggregations; only the per-title one is shuffled, and only after partial aggregation. Unlike in
alternating least squares, no task has to hold all ratings of a bestseller. Only a small Gram matrix
is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import NEIGHBOURS, SEED
from ratinglens.functions.draws import hash_to_fraction
from ratinglens.functions.vectors import dot, scaled
from ratinglens.models.titles import TitleModel
from ratinglens.operators.dense import top_k_by_dot_product
from ratinglens.operators.packs import Columns
from ratinglens.operators.parts import Links, Part
from ratinglens.operators.skew import skew_join
from ratinglens.sources.scratch import LoopState, materialize
from ratinglens.sources.store import Store

FACTORS = 16

# Spectral shift. Every title has cosine similarity 1 with itself, which carries no information. Subtracting
# half of the diagonal speeds up convergence and cannot make a weaker component dominate a stronger one.
_SHIFT = 0.5


class _SubspaceIteration:
    """Approximates the leading eigenvectors of the cosine similarity matrix of materialized cells.

    The materialized ``item_id, norm`` rows are applied to the item vectors, which keeps the links compact.
    """

    def __init__(self, norms: DataFrame, cells: DataFrame, n_factors: int):
        links = Links(
            cells.select("item_id", F.col("feature").alias("user_id"), "value")
        )
        self._items = norms
        self._links = links
        self._size = n_factors

    def solve(self, passes: int, seed: int) -> tuple[DataFrame, DataFrame]:
        """Return ``user_id, vector`` and ``item_id, vector`` factors whose dot products approximate the matrix."""
        axes = F.sequence(F.lit(1), F.lit(self._size))
        initial_vector = F.transform(
            axes, lambda axis: hash_to_fraction(seed, "item_id", axis) - 0.5
        )
        basis = self._items.select("item_id", initial_vector.alias("vector"))
        state = LoopState(self._items.sparkSession)
        links = self._links

        def project_to_readers(
            part: Part, item_factors: Columns
        ) -> Iterator[np.ndarray]:
            return (
                part.per_reader(part.columns[0] * axis[part.item])
                for axis in item_factors
            )

        def project_back_to_items(
            part: Part, item_factors: Columns
        ) -> Iterator[np.ndarray]:
            return (
                part.per_item(part.columns[0] * axis[part.reader])
                for axis in project_to_readers(part, item_factors)
            )

        for _ in range(passes - 1):
            sums = links.sums(
                links.of_items(self._by_norm(basis)), project_back_to_items
            )
            projected = self._by_norm(links.item_rows(sums)).withColumn(
                "weight", F.lit(1.0)
            )
            shift = basis.withColumn("weight", F.lit(-_SHIFT))
            basis = self._orthonormal(
                state.advance(self._sum(projected.union(shift), "item_id"))
            )
        scaled_basis = links.of_items(self._by_norm(basis))
        item_vectors = self._by_norm(
            links.item_rows(links.sums(scaled_basis, project_back_to_items))
        )
        return links.reader_rows(scaled_basis, project_to_readers), materialize(
            item_vectors
        )

    def _by_norm(self, vectors: DataFrame) -> DataFrame:
        scaled_vector = scaled(
            F.col("vector"), F.coalesce(F.try_divide(F.lit(1), "norm"), F.lit(0.0))
        )
        return vectors.join(self._items, "item_id").select(
            "item_id", scaled_vector.alias("vector")
        )

    def _sum(self, df: DataFrame, key: str) -> DataFrame:
        weighted_sums = (
            F.sum(F.col("weight") * F.col("vector")[axis]) for axis in range(self._size)
        )
        return df.groupBy(key).agg(F.array(*weighted_sums).alias("vector"))

    def _orthonormal(self, vectors: DataFrame) -> DataFrame:
        """Orthonormalize the columns; those beyond the matrix's rank become 0."""
        gram_rows = self._sum(
            vectors.select("vector", F.posexplode("vector").alias("axis", "weight")),
            "axis",
        )
        gram = np.zeros((self._size, self._size))
        for axis, products in gram_rows.collect():
            gram[axis] = products
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_nonzero = eigenvalues > eigenvalues.max() * 1e-12
        whitening = eigenvectors * np.where(
            is_nonzero, 1 / np.sqrt(np.where(is_nonzero, eigenvalues, 1)), 0
        )
        columns = F.from_json(F.lit(str(whitening.T.tolist())), "array<array<double>>")
        return vectors.withColumn(
            "vector", F.transform(columns, lambda column: dot(column, F.col("vector")))
        )


def compute_title_embeddings(
    model: TitleModel, n_factors: int = FACTORS, passes: int = 3, seed: int = SEED
) -> DataFrame:
    """Return ``item_id, vector``: unit-length embeddings that are close for titles with similar readers."""
    norms = model.space.lengths.select("item_id", F.sqrt("squares").alias("norm"))
    _, vectors = _SubspaceIteration(norms, model.space.cells, n_factors).solve(
        passes, seed
    )
    vector = F.col("vector")
    inverse_norm = F.try_divide(F.lit(1), F.sqrt(dot(vector, vector)))
    return materialize(vectors.withColumn("vector", scaled(vector, inverse_norm)))


def find_embedding_neighbours(
    model: TitleModel, embeddings: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return ``title, embedding, neighbours`` with the ``k`` nearest titles by embedding, nearest first."""
    self_pairs = embeddings.select(F.col("item_id").alias("query_id"), "item_id")
    top_k = top_k_by_dot_product(
        embeddings.toDF("query_id", "vector"), embeddings, self_pairs, k
    )
    ranked_titles = F.sort_array(F.collect_list(F.struct("rank", "title")))["title"]
    neighbours = (
        model.with_titles(top_k)
        .groupBy("query_id")
        .agg(ranked_titles)
        .toDF("item_id", "neighbours")
    )
    return (
        model.titles.join(embeddings, "item_id")
        .join(neighbours, "item_id", "left")
        .select(
            "title",
            F.col("vector").alias("embedding"),
            F.coalesce("neighbours", F.array()).alias("neighbours"),
        )
    )


@dataclass(frozen=True)
class TasteModel:
    """Latent factors for ``readers`` (``user_id, vector``) and ``titles`` (``item_id, title, vector``).

    The dot product of a reader vector and a title vector scores how likely the reader is to read the title.
    ``read`` holds the ``user_id, item_id`` pairs already observed.
    """

    readers: DataFrame
    titles: DataFrame
    read: DataFrame

    @classmethod
    def fit(
        cls,
        model: TitleModel,
        n_factors: int = FACTORS,
        passes: int = 4,
        seed: int = SEED,
    ) -> "TasteModel":
        """Fit on implicit feedback: which books a reader rates is more informative than the rating values."""
        cells = model.space.cells
        norms = materialize(
            cells.groupBy("item_id").agg(F.sqrt(F.count("*")).alias("norm"))
        )
        readers, titles = _SubspaceIteration(
            norms, cells.withColumn("value", F.lit(1)), n_factors
        ).solve(passes, seed)
        titles = titles.join(norms, "item_id").join(model.titles, "item_id")
        return cls(
            readers,
            titles.select(
                "item_id",
                "title",
                scaled(F.col("vector"), F.col("norm")).alias("vector"),
            ),
            cells.select(F.col("feature").alias("user_id"), "item_id"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Load the latest complete model snapshot from ``path``."""
        return cls(*Store(spark, path).read_together("readers", "titles", "read"))

    def save(self, path: str) -> "TasteModel":
        """Save the model and return the saved copy."""
        with Store(self.titles.sparkSession, path).snapshot() as commit:
            return TasteModel(
                **{name: commit.write(name, df) for name, df in vars(self).items()}
            )

    def recommend(self, n: int = NEIGHBOURS, **flag_tables: DataFrame) -> DataFrame:
        """Return ``user_id, rank, title, score`` for each reader's top ``n`` unread titles.

        Each of ``flag_tables`` holds distinct ``user_id, item_id`` pairs and adds a boolean column flagging matches.
        """
        top_n = top_k_by_dot_product(
            self.readers.withColumnRenamed("user_id", "query_id"),
            self.titles.select("item_id", "vector"),
            self.read.withColumnRenamed("user_id", "query_id"),
            n,
        )
        flagged = top_n.withColumnRenamed("query_id", "user_id")
        join_keys = ["user_id", "item_id"]
        for name, pairs in flag_tables.items():
            flags = materialize(pairs.select(*join_keys)).withColumn(name, F.lit(True))
            flagged = flagged.join(flags, join_keys, "left").fillna(False, [name])
        labelled = skew_join(
            flagged,
            materialize(self.titles.select("item_id", "title")),
            "item_id",
            keys_like=top_n,
        )
        return labelled.select("user_id", "rank", "title", "score", *flag_tables)
