"""The recommender's model: popular titles as vectors of their readers' ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS, NEIGHBOURS, SEED
from ratinglens.functions.draws import draw
from ratinglens.operators.cosine import VectorSpace
from ratinglens.operators.ranking import NumberedRows, SortOrder, number_rows
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import (
    is_popular,
    mean_rating,
    positive,
    aggregate_positive_ratings,
    aggregate_by_item_and_reader,
    titled,
)
from ratinglens.sources.schemas import BOOKS, DETAIL_COLUMNS
from ratinglens.sources.scratch import materialize
from ratinglens.sources.store import Store


def get_popular_items(
    books: DataFrame,
    ratings: DataFrame,
    min_ratings: int = MIN_RATINGS,
    label: str = "title",
) -> DataFrame:
    """Return ``<label>, n_ratings, book_seq`` for titles or authors with at least ``min_ratings`` positive ratings.

    The threshold counts rating rows before averaging, including those with a null user. At least one
    must have a user, since there would be no vector otherwise.
    """
    return _filter_popular(
        aggregate_positive_ratings(books, ratings, label), min_ratings, label
    )


def _filter_popular(
    totals: DataFrame, min_ratings: int, label: str = "title"
) -> DataFrame:
    return totals.filter(is_popular(min_ratings)).select(label, "n_ratings", "book_seq")


def counts_before_and_after(
    books: DataFrame,
    ratings: DataFrame,
    new_ratings: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> list[DataFrame]:
    """Compute the ``totals`` for fitting a model before and after adding ``new_ratings``, in a single scan.

    Both have ``title, n_ratings, has_reader, book_seq`` per popular title. New ratings never make a title unpopular.
    """
    existing_ratings = ratings.select(
        "isbn", "user_id", "rating", F.lit(True).alias("before")
    )
    combined = positive(
        existing_ratings.union(
            new_ratings.select("isbn", "user_id", "rating", F.lit(False))
        )
    )

    def aggregate_edition(stage: str) -> Column:
        has_reader = F.bool_or(F.col(stage) & F.col("user_id").isNotNull())
        return F.struct(
            F.count_if(stage).alias("n_ratings"), has_reader.alias("has_reader")
        ).alias(stage)

    def aggregate_title(stage: str) -> Column:
        return F.struct(
            F.sum(f"{stage}.n_ratings").alias("n_ratings"),
            F.bool_or(f"{stage}.has_reader").alias("has_reader"),
            F.min(F.when(F.col(f"{stage}.n_ratings") > 0, F.col("book_seq"))).alias(
                "book_seq"
            ),
        ).alias(stage)

    stages = ("before", "after")
    per_isbn = (
        combined.withColumn("after", F.lit(True))
        .groupBy("isbn")
        .agg(*map(aggregate_edition, stages))
    )
    editions = skew_join(
        titled(books.select("isbn", "book_seq", "title")), per_isbn, "isbn"
    )
    counts = editions.groupBy("title").agg(*map(aggregate_title, stages))
    counts = materialize(counts.filter(F.col("after.n_ratings") >= min_ratings))
    return [
        counts.select("title", f"{stage}.*").filter(is_popular(min_ratings))
        for stage in stages
    ]


def assign_title_ids(
    books: DataFrame, ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> NumberedRows:
    """Assign each model title its ``item_id`` without building the vectors."""
    return number_rows(
        get_popular_items(books, ratings, min_ratings), ["title"], "item_id"
    )


def sample_title(titles: NumberedRows, seed: int = SEED) -> DataFrame:
    """Sample one numbered title uniformly at random. Returns no rows for empty input."""
    return titles.rows.filter(F.col("item_id") == draw(max(titles.size, 1), seed))


def build_reader_vectors(
    books: DataFrame,
    ratings: DataFrame,
    items: DataFrame,
    label: str = "title",
    order: SortOrder = (),
) -> VectorSpace:
    """Build a vector per item holding each reader's mean positive rating across all its editions."""
    items, size = number_rows(items, [*order, label], "item_id")
    totals = aggregate_by_item_and_reader(books, positive(ratings), items, label)
    return VectorSpace(items, materialize(compute_mean_cells(totals)), size)


def compute_mean_cells(totals: DataFrame) -> DataFrame:
    """Convert rating totals per item and reader into vector space cells holding the mean rating."""
    return totals.select(
        "item_id", F.col("user_id").alias("feature"), mean_rating().alias("value")
    )


@dataclass(frozen=True)
class TitleModel:
    """The popular titles, numbered in code-point order, and the catalogue that describes them.

    A saved model's ``catalogue`` has one row per title, which also includes its ``n_readers`` and ``norm``.
    """

    space: VectorSpace
    catalogue: DataFrame

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        ratings: DataFrame,
        min_ratings: int = MIN_RATINGS,
        totals: DataFrame | None = None,
    ) -> "TitleModel":
        """Build the model. Only the ratings of popular titles are shuffled.

        Pass precomputed ``totals`` from :func:`aggregate_positive_ratings` to avoid a scan.
        """
        totals = (
            aggregate_positive_ratings(books, ratings) if totals is None else totals
        )
        return cls(
            build_reader_vectors(books, ratings, _filter_popular(totals, min_ratings)),
            books,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TitleModel":
        """Load the latest complete model snapshot from ``path``."""
        titles, vectors = Store(spark, path).read_together("titles", "vectors")
        return cls._stored(titles, vectors, titles.count())

    def save(self, path: str, **extra_tables: DataFrame) -> "TitleModel":
        """Save the tables needed to serve requests, plus any ``extra_tables``, and return the saved model."""
        with Store(self.catalogue.sparkSession, path).snapshot() as commit:
            commit.write_all(**extra_tables)
            norms = self.space.norms.withColumnRenamed("n_features", "n_readers")
            titles = commit.write("titles", self.details.join(norms, "item_id"))
            vectors = commit.write(
                "vectors", self.space.divided_by(titles.select("item_id", "norm"))
            )
        return self._stored(titles, vectors, self.space.size)

    @classmethod
    def _stored(cls, titles: DataFrame, vectors: DataFrame, size: int) -> "TitleModel":
        items = titles.select("item_id", "title", "n_ratings", "book_seq")
        return cls(VectorSpace(items, vectors, size), titles)

    @property
    def titles(self) -> DataFrame:
        """``item_id, title, n_ratings, book_seq`` of every model title."""
        return self.space.items

    @property
    def details(self) -> DataFrame:
        """:attr:`titles` with the author, year, publisher and cover of the first rated edition."""
        BOOKS.check(["isbn", *self.catalogue.columns], "of the model", DETAIL_COLUMNS)
        return self.titles.join(
            self.catalogue.select("book_seq", *DETAIL_COLUMNS), "book_seq"
        )

    def named(self, titles: DataFrame) -> DataFrame:
        """Filter :attr:`titles` to those in the given DataFrame's ``title`` column."""
        return self.titles.join(titles.select("title").distinct(), "title", "left_semi")

    def random_title(self, seed: int = SEED) -> DataFrame:
        """Sample one row of :attr:`titles` uniformly at random. Returns no rows if the model is empty."""
        return sample_title(NumberedRows(self.titles, self.space.size), seed)

    def with_titles(self, df: DataFrame) -> DataFrame:
        """Add a ``title`` column by joining on ``item_id``."""
        return self.space.per_item(df, self.titles.select("item_id", "title"))

    def cells(self, titles: DataFrame | None = None) -> DataFrame:
        """Return ``title, user_id, mean_rating, unit_weight`` for all :attr:`titles` or the given subset."""
        labels = (self.titles if titles is None else titles).select("item_id", "title")
        labelled = skew_join(
            self.space.unit_cells,
            labels,
            "item_id",
            keys_like=self.space.cells,
            size_like=self.titles,
        )
        return labelled.select(
            "title",
            F.col("feature").alias("user_id"),
            F.col("value").alias("mean_rating"),
            F.col("weight").alias("unit_weight"),
        )

    def neighbours(
        self, k: int = NEIGHBOURS, queries: DataFrame | None = None
    ) -> DataFrame:
        """Return ``query_title, rank, title, distance`` for all :attr:`titles` or the subset in ``queries``."""
        return self.space.labelled(self.space.nearest(k, queries), "title")

    def distances_from(self, title: str) -> DataFrame:
        """Return ``title, n_shared, distance`` for every model title, or no rows if ``title`` is not in the model."""
        query = self.titles.filter(F.col("title") == title)
        return self.space.distances_from(query).select("title", "n_shared", "distance")
