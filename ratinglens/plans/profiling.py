"""Profiling and data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from ratinglens.operators import popularity, quality, sketches
from ratinglens.sources.scratch import new_scratch_path
from ratinglens.sources.store import Store
from ratinglens.sources.tables import Tables


def _load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {"books": tables.books, "readers": tables.readers, "ratings": tables.ratings}


def preview_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five catalogue rows."""
    return quality.preview(Tables(spark, data_dir).books, "book_seq")


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ratings, ordered by user, ISBN and rating."""
    return quality.preview(Tables(spark, data_dir).ratings)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema, size and missing values of the books, readers and ratings tables."""
    return quality.profile(_load_source_tables(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, type and nullability of each input column."""
    return quality.schemas(spark, _load_source_tables(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each input table."""
    return quality.get_table_shapes(_load_source_tables(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each input column."""
    return table_profile(spark, data_dir).select(
        "table_name", "column_name", "n_missing"
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows, duplicate keys and invalid values that cause joins to drop or duplicate rows."""
    tables = Tables(spark, data_dir)
    return quality.check_key_integrity(tables.books, tables.readers, tables.ratings)


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose ratings are split across spellings that differ only in case or whitespace."""
    tables = Tables(spark, data_dir)
    return quality.find_spelling_variants(tables.books, tables.ratings)


def recover_orphan_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated ISBNs missing from the catalogue, and the entries they match after normalisation."""
    tables = Tables(spark, data_dir)
    return quality.find_orphan_isbns(tables.books, tables.ratings)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, readers and editions remaining after each step of cleaning the model input."""
    tables = Tables(spark, data_dir)
    return popularity.cleaning_funnel(tables.books, tables.ratings)


def title_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including quartiles, of the positive rating count per title."""
    tables = Tables(spark, data_dir)
    return popularity.summarise_counts(
        popularity.count_ratings_by_title(tables.books, tables.ratings)
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and density of the title-by-reader matrix."""
    tables = Tables(spark, data_dir)
    return popularity.matrix_shape(tables.books, tables.ratings)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and request coverage across seven popularity thresholds."""
    tables = Tables(spark, data_dir)
    return popularity.threshold_sweep(
        tables.books, tables.ratings, requests=tables.title_requests
    )


def approx_count_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the positive rating count per title."""
    tables = Tables(spark, data_dir)
    return sketches.approx_quartiles(
        popularity.count_ratings_by_title(tables.books, tables.ratings)
    )


def approx_most_rated_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter ISBNs that each account for at least 0.1% of all ratings."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).ratings, "isbn")


def approx_title_readers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct readers per title by saving and merging sketches of the historical ratings and the feed."""
    tables = Tables(spark, data_dir)
    with Store(
        spark, output or new_scratch_path(spark, "reader-sketches")
    ).snapshot() as commit:
        historical_sketches = commit.write(
            "ratings", sketches.reader_sketches(tables.books, tables.ratings)
        )
        feed_sketches = commit.write(
            "rating_feed", sketches.reader_sketches(tables.books, tables.rating_feed)
        )
    return sketches.estimate_readers(historical_sketches.union(feed_sketches))
