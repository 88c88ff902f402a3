"""Rating counts and means over joins, computed without building the full join result.

The catalogue has duplicate ISBNs and the readers have duplicate ids, so a join counts a rating once
per duplicate. *Rating totals* are rows with ``n_ratings`` and ``rating_sum``. Joining them to a
deduplicated table and multiplying both by its ``copies`` count gives the same result from far fewer
rows, and lets a bestseller's ratings be pre-aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.ratings import is_finite, is_positive
from ratinglens.operators.skew import lookup_join, skew_join


def positive(ratings: DataFrame) -> DataFrame:
    """Return the rows with a finite rating above 0."""
    return ratings.filter(is_positive(F.col("rating")))


def titled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null title."""
    return df.filter(F.col("title").isNotNull())


def to_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Convert each rating to a totals row. Non-finite ratings keep their row but are not counted or summed."""
    is_valid = is_finite(F.col("rating"))
    return ratings.select(
        *keys,
        F.when(is_valid, 1).otherwise(0).cast("bigint").alias("n_ratings"),
        F.when(is_valid, F.col("rating")).alias("rating_sum"),
    )


def sum_totals(totals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum rating totals by ``keys``."""
    return totals_df.groupBy(*keys).agg(*totals())


def totals() -> list[Column]:
    """Return the aggregate expressions that sum rating totals."""
    return [
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]


def mean_rating() -> Column:
    """Return the mean rating of a totals row, or null if it has no ratings."""
    return F.try_divide("rating_sum", "n_ratings").alias("mean_rating")


def deduplicate_with_counts(
    df: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Drop null keys and deduplicate by ``key`` and ``columns``, counting occurrences in ``copies``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key, *columns)
        .agg(F.count("*").alias("copies"))
    )


def scale_by_duplicate_count(joined_df: DataFrame) -> DataFrame:
    """Multiply rating totals by the joined row's ``copies`` count, then drop that column."""
    scaled_columns = {
        name: F.col(name) * F.col("copies") for name in ("n_ratings", "rating_sum")
    }
    return joined_df.withColumns(scaled_columns).drop("copies")


def join_totals(
    totals_df: DataFrame, deduplicated_df: DataFrame, key: str, **join_kwargs: DataFrame
) -> DataFrame:
    """Inner-join rating totals to the result of :func:`deduplicate_with_counts` and scale them by ``copies``."""
    return scale_by_duplicate_count(
        skew_join(totals_df, deduplicated_df, key, **join_kwargs)
    )


def aggregate_by_title(totals_df: DataFrame, books: DataFrame, *keys: str) -> DataFrame:
    """Join rating totals to books on ``isbn`` and sum them by ``keys`` and title, including null titles."""
    isbn_totals = sum_totals(totals_df, "isbn", *keys)
    return sum_totals(
        skew_join(books.select("isbn", "title"), isbn_totals, "isbn"), *keys, "title"
    )


def aggregate_edition_ratings(
    books: DataFrame, ratings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join catalogue rows to their positive rating totals; ``has_reader`` is true if any such rating has a user id."""
    isbn_totals = (
        to_rating_totals(positive(ratings), "isbn", "user_id")
        .groupBy("isbn")
        .agg(*totals(), (F.count("user_id") > 0).alias("has_reader"))
    )
    return skew_join(books, isbn_totals, "isbn", how)


def aggregate_positive_ratings(
    books: DataFrame,
    ratings: DataFrame,
    label_column: str = "title",
    how: str = "inner",
) -> DataFrame:
    """Aggregate positive ratings by non-null title, or by another catalogue column.

    Each row has the rating totals, ``has_reader`` (whether any of the ratings has a user id) and the
    lowest ``book_seq`` among the rated editions. ``how="left"`` also includes unrated editions.
    """
    editions = books.select("isbn", "book_seq", label_column).filter(
        F.col(label_column).isNotNull()
    )
    return (
        aggregate_edition_ratings(editions, ratings, how)
        .groupBy(label_column)
        .agg(*merge_totals_exprs())
    )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge rows from :func:`aggregate_positive_ratings`."""
    return [
        *totals(),
        F.max("has_reader").alias("has_reader"),
        F.min("book_seq").alias("book_seq"),
    ]


def is_popular(min_ratings: int) -> Column:
    """Return a predicate for rows from :func:`aggregate_positive_ratings` that qualify for a model."""
    return (F.col("n_ratings") >= min_ratings) & F.col("has_reader")


def aggregate_by_item_and_reader(
    books: DataFrame,
    ratings: DataFrame,
    items: DataFrame,
    label_column: str = "title",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return rating totals by ``item_id`` and non-null ``user_id``.

    ``items`` maps the selected values of the catalogue's ``label_column`` to item ids and provides
    the passthrough columns listed in ``carry``.
    """
    return sum_totals(
        map_ratings_to_items(books, ratings, items, label_column, carry),
        "item_id",
        *carry,
        "user_id",
    )


def map_ratings_to_items(
    books: DataFrame,
    ratings: DataFrame,
    items: DataFrame,
    label_column: str = "title",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one totals row per rating and item, the unaggregated form of :func:`aggregate_by_item_and_reader`."""
    isbn_labels = books.select("isbn", label_column)
    editions = deduplicate_with_counts(
        skew_join(
            isbn_labels, items.select(label_column, "item_id", *carry), label_column
        ),
        "isbn",
        "item_id",
        *carry,
    )
    user_ratings = ratings.filter(F.col("user_id").isNotNull()).select(
        "user_id", "isbn", "rating"
    )
    return scale_by_duplicate_count(
        to_rating_totals(
            lookup_join(user_ratings, editions, "isbn"),
            "item_id",
            *carry,
            "user_id",
            "copies",
        )
    )


def build_title_keys(books: DataFrame) -> DataFrame:
    """Return ``title, item_id`` for all non-null titles, using the lowest ``book_seq`` as a surrogate key.

    An integer key is much cheaper to shuffle than a title, and this one can be assigned without a sort.
    """
    return titled(books).groupBy("title").agg(F.min("book_seq").alias("item_id"))
