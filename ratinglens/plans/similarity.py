"""Queries that build the title-by-reader matrix and run similarity searches over it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratinglens.defaults import FOCUS_TITLE, LONG_TAIL_MIN_RATINGS, MIN_RATINGS
from ratinglens.jobs import recommend
from ratinglens.models import variants
from ratinglens.models.titles import TitleModel
from ratinglens.operators import exports
from ratinglens.sources.schemas import DETAIL_COLUMNS
from ratinglens.sources.scratch import new_scratch_path, materialize
from ratinglens.sources.store import Store
from ratinglens.sources.tables import Tables


def _fit_model(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS
) -> TitleModel:
    tables = Tables(spark, data_dir)
    return TitleModel.fit(tables.books, tables.ratings, min_ratings)


def build_title_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the model, then return its titles with their counts, norms and metadata."""
    tables = Tables(spark, data_dir)
    saved_model = recommend.build_model(
        spark,
        tables.books,
        tables.ratings,
        output or new_scratch_path(spark, "title-model"),
    )
    return saved_model.catalogue.select(
        "title", "n_ratings", "n_readers", "norm", *DETAIL_COLUMNS
    )


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero matrix cells as mean ratings and L2-normalised weights."""
    return _fit_model(spark, data_dir).cells()


def title_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reader count and L2 norm of each model title's vector."""
    model = _fit_model(spark, data_dir)
    norms = model.space.norms.withColumnRenamed("n_features", "n_readers")
    return model.with_titles(norms).select("title", "n_readers", "norm")


def requested_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix cells of the requested model titles."""
    model = _fit_model(spark, data_dir)
    return model.cells(model.named(Tables(spark, data_dir).title_requests))


def sparse_matrix_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the matrix ``entries`` in coordinate (COO) format, with ``titles`` and ``readers`` index lookup tables."""
    matrix = exports.build_indexed_matrix(_fit_model(spark, data_dir).space)
    with Store(
        spark, output or new_scratch_path(spark, "sparse-matrix")
    ).snapshot() as commit:
        commit.write("titles", matrix.titles)
        commit.write("readers", matrix.readers)
        return commit.write("entries", matrix.entries)


def reader_pivot(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (), n: int = 20
) -> DataFrame:
    """Pivot the matrix to one column per reader in ``user_ids``, defaulting to the ``n`` most active readers."""
    space = _fit_model(spark, data_dir).space
    return exports.pivot_readers(
        space, user_ids or exports.get_most_active_readers(space, n)
    )


def year_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated cells of the title-by-ISBN matrix of publication years."""
    return variants.build_year_cells(Tables(spark, data_dir).books)


def all_title_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five nearest neighbours of each model title to a table."""
    return recommend.publish_neighbours(
        spark,
        _fit_model(spark, data_dir),
        output or new_scratch_path(spark, "neighbours"),
    )


def requested_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each requested model title."""
    model = _fit_model(spark, data_dir)
    return model.neighbours(
        queries=materialize(model.named(Tables(spark, data_dir).title_requests))
    )


def distances_from_title(
    spark: SparkSession, data_dir: str, title: str = FOCUS_TITLE
) -> DataFrame:
    """Compute the cosine distance from ``title`` to every model title."""
    return _fit_model(spark, data_dir).distances_from(title)


def long_tail_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each title with at least ten positive ratings."""
    return _fit_model(spark, data_dir, LONG_TAIL_MIN_RATINGS).neighbours()


def approx_title_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each title with at least ten positive ratings."""
    return variants.approx_title_neighbours(
        _fit_model(spark, data_dir, LONG_TAIL_MIN_RATINGS)
    )


def approx_similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each reader who rated at least five model titles."""
    return variants.find_similar_readers(_fit_model(spark, data_dir))


def neighbours_for_unpopular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest model titles for each title below the popularity threshold."""
    tables = Tables(spark, data_dir)
    return variants.neighbours_for_unpopular_titles(tables.books, tables.ratings)


def neighbours_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each model title within each age band."""
    return variants.neighbours_by_age_band(
        _fit_model(spark, data_dir), Tables(spark, data_dir).readers
    )


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar authors for each popular author, based on reader ratings."""
    tables = Tables(spark, data_dir)
    return variants.find_similar_authors(tables.books, tables.ratings)


def also_read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules between titles that share readers, with confidence and lift."""
    tables = Tables(spark, data_dir)
    return variants.compute_association_rules(tables.books, tables.ratings)
