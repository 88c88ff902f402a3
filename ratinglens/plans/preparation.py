"""Standalone queries for the data preparation steps: cleaning, labelling and joining the input rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import FOCUS_TITLE, MIN_RATINGS
from ratinglens.functions.ages import broad_band, five_year_band
from ratinglens.operators import analytics, facts, popularity
from ratinglens.operators.tallies import positive, titled
from ratinglens.sources.schemas import BOOKS
from ratinglens.sources.scratch import new_scratch_path
from ratinglens.sources.store import Store
from ratinglens.sources.tables import Tables, with_csv_headers


def readers_of_plausible_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readers aged 10 to 100."""
    return analytics.filter_plausible_ages(Tables(spark, data_dir).readers)


def readers_in_five_year_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reader to a five-year age band."""
    return Tables(spark, data_dir).readers.select(
        "user_id", five_year_band(F.col("age")).alias("age_band")
    )


def readers_in_broad_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reader to a broad age band."""
    return Tables(spark, data_dir).readers.select(
        "user_id", broad_band(F.col("age")).alias("age_band")
    )


def positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings above 0."""
    return positive(Tables(spark, data_dir).ratings)


def books_under_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with columns renamed to their CSV headers."""
    return with_csv_headers(Tables(spark, data_dir).books, BOOKS)


def ratings_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to every catalogue row with the same ISBN."""
    tables = Tables(spark, data_dir)
    return facts.with_editions(facts.select_ratings(tables.ratings), tables.books)


def ratings_with_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to registered readers to add the reader's age."""
    tables = Tables(spark, data_dir)
    return facts.with_readers(facts.select_ratings(tables.ratings), tables.readers)


def titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive ratings for editions that have a title."""
    return titled(positive(ratings_with_books(spark, data_dir)))


def filled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to books and drop rows with a missing rating."""
    return ratings_with_books(spark, data_dir).dropna(subset=["rating"])


def ratings_of_title(
    spark: SparkSession, data_dir: str, title: str = FOCUS_TITLE
) -> DataFrame:
    """Return the ratings for all editions of ``title``."""
    tables = Tables(spark, data_dir)
    return facts.with_editions(
        facts.select_ratings(tables.ratings),
        tables.books.filter(F.col("title") == title),
    )


def rating_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a fact table of ratings enriched with reader age band and edition details."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output or new_scratch_path(spark, "rating-facts"))
    return store.publish(
        "facts", facts.rating_facts(tables.books, tables.readers, tables.ratings)
    )


def positive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive ratings per title, omitting titles that have none."""
    tables = Tables(spark, data_dir)
    return popularity.count_ratings_by_title(tables.books, tables.ratings)


def ratings_with_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive ratings with their title's positive rating count, including rows without a title."""
    tables = Tables(spark, data_dir)
    return popularity.join_ratings_with_counts(tables.books, tables.ratings)


def titled_ratings_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive ratings with their title's positive rating count, excluding rows without a title."""
    return popular_ratings(spark, data_dir, min_ratings=1)


def popular_ratings(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the recommender's input: positive ratings for titles with at least ``min_ratings`` of them."""
    tables = Tables(spark, data_dir)
    return popularity.join_ratings_with_counts(
        tables.books, tables.ratings, min_ratings
    )


def title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated title with the author, year, publisher and cover of its representative edition."""
    tables = Tables(spark, data_dir)
    return facts.title_details(tables.books, tables.ratings)


def editions_of_requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalogue rows for titles that appear in ``title_requests``."""
    tables = Tables(spark, data_dir)
    return facts.filter_editions_by_title(tables.books, tables.title_requests)


def editions_of_popular_titles(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return all catalogue rows for titles with at least ``min_ratings`` positive ratings."""
    tables = Tables(spark, data_dir)
    counts = popularity.count_ratings_by_title(tables.books, tables.ratings)
    return facts.filter_editions_by_title(
        tables.books, counts.filter(F.col("n_ratings") >= min_ratings)
    )
