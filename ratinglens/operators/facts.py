"""Row-level joins of ratings, readers and the catalogue. Duplicate join keys multiply rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.ages import broad_band
from ratinglens.functions.ratings import nan_to_null
from ratinglens.operators.skew import many_to_many_join, skew_join
from ratinglens.operators.tallies import aggregate_positive_ratings
from ratinglens.sources.schemas import DETAIL_COLUMNS

_EDITION_COLUMNS = ("book_seq", "title", "author", "year_raw", "publisher")


def select_ratings(ratings: DataFrame) -> DataFrame:
    """Select ``user_id, isbn, rating``, converting NaN ratings to null."""
    return ratings.select(
        "user_id", "isbn", nan_to_null(F.col("rating")).alias("rating")
    )


def with_readers(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Add the reader's ``age`` and broad ``age_band``. Ratings with no matching reader are dropped."""
    ages = readers.select("user_id", nan_to_null(F.col("age")).alias("age"))
    joined = many_to_many_join(ratings, ages, "user_id")
    return joined.select(
        *ratings.columns, "age", broad_band(F.col("age")).alias("age_band")
    )


def with_editions(
    ratings: DataFrame, books: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the catalogue columns, excluding cover images. Ratings with no matching ISBN are dropped."""
    joined = many_to_many_join(
        ratings, books.select("isbn", *_EDITION_COLUMNS), "isbn", left_like=keys_like
    )
    return joined.select(*ratings.columns, *_EDITION_COLUMNS)


def rating_facts(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each rating to its reader and edition."""
    return with_editions(
        with_readers(select_ratings(ratings), readers), books, keys_like=ratings
    )


def title_details(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each title's positive rating count (``n_ratings``) and first catalogue row with a rating above 0."""
    title_stats = aggregate_positive_ratings(books, ratings).select(
        "n_ratings", "book_seq"
    )
    return title_stats.join(books, "book_seq").select(
        "title", "n_ratings", "book_seq", "isbn", *DETAIL_COLUMNS
    )


def filter_editions_by_title(books: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the catalogue rows whose title appears in the ``title`` column of ``titles``."""
    return skew_join(
        books, titles.select("title").distinct(), "title", "left_semi"
    ).select(books.columns)
