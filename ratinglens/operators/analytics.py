"""Statistics and leaderboards of titles, and of readers by age.

Unlike the recommender, these analyses include ratings of 0 and treat null titles as a group of their own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.functions.ages import (
    NARROW_BAND_YEARS,
    OLDEST,
    broad_band,
    five_year_band,
    is_plausible_age,
)
from ratinglens.functions.ratings import is_finite
from ratinglens.operators.ranking import (
    count_quantile,
    rank_all,
    top_per_group,
    top_rows,
)
from ratinglens.operators.tallies import (
    sum_totals,
    to_rating_totals,
    deduplicate_with_counts,
    join_totals,
    mean_rating,
    aggregate_by_title,
    scale_by_duplicate_count,
)


def leaderboard_order(*measures: Column | str) -> list[Column]:
    """Return the leaderboard sort order: each measure descending, then title ascending, with nulls last."""
    return [
        *(F.desc_nulls_last(measure) for measure in measures),
        F.asc_nulls_last("title"),
    ]


def filter_plausible_ages(readers: DataFrame) -> DataFrame:
    """Keep readers aged 10 to 100."""
    return readers.filter(is_plausible_age(F.col("age")))


def age_distribution(readers: DataFrame) -> DataFrame:
    """Return ``position, age_band, n_readers`` per five-year band, ordered lexicographically by label."""
    bands = filter_plausible_ages(readers).groupBy(
        five_year_band(F.col("age")).alias("age_band")
    )
    counts = bands.agg(F.count("*").alias("n_readers"))
    return top_rows(
        counts, ["age_band"], OLDEST // NARROW_BAND_YEARS
    ).withColumnRenamed("rank", "position")


def mean_ratings_by_title(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``title, n_ratings, mean_rating`` over all raters, registered or not."""
    return aggregate_by_title(to_rating_totals(ratings, "isbn"), books).select(
        "title", "n_ratings", mean_rating()
    )


def assign_age_bands(readers: DataFrame) -> DataFrame:
    """Return ``user_id, age_band, copies``, where ``copies`` is the row count per reader and broad band."""
    return deduplicate_with_counts(
        readers, "user_id", broad_band(F.col("age")).alias("age_band")
    )


def aggregate_by_band_and_title(
    books: DataFrame, readers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Aggregate registered readers' ratings by ``age_band`` and ``title``."""
    totals = join_totals(
        to_rating_totals(ratings, "user_id", "isbn"),
        assign_age_bands(readers),
        "user_id",
    )
    return aggregate_by_title(totals, books, "age_band")


def title_stats(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``title, n_ratings, mean_rating`` over registered readers."""
    totals = join_totals(
        to_rating_totals(ratings, "user_id", "isbn"),
        deduplicate_with_counts(readers, "user_id"),
        "user_id",
    )
    return aggregate_by_title(totals, books).select("title", "n_ratings", mean_rating())


def single_title_stats(
    books: DataFrame, readers: DataFrame, ratings: DataFrame, title: str
) -> DataFrame:
    """Return one ``n_ratings, mean_rating`` row for a title. Only its own ratings are joined to the readers."""
    editions = deduplicate_with_counts(books.filter(F.col("title") == title), "isbn")
    per_reader = sum_totals(
        join_totals(to_rating_totals(ratings, "user_id", "isbn"), editions, "isbn"),
        "user_id",
    )
    registered = per_reader.join(deduplicate_with_counts(readers, "user_id"), "user_id")
    return grand_total(scale_by_duplicate_count(registered))


def grand_total(totals: DataFrame) -> DataFrame:
    """Return one ``n_ratings, mean_rating`` row, even for empty input."""
    return sum_totals(totals).select(
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), mean_rating()
    )


def top_mean_titles(means: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` titles by mean rating, regardless of rating count."""
    return top_rows(means, leaderboard_order("mean_rating"), n)


def best_titles(stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles by mean rating, breaking ties by rating count."""
    return top_rows(
        stats.select("title", "mean_rating", "n_ratings"),
        leaderboard_order("mean_rating", "n_ratings"),
        n,
    )


def most_rated_titles(stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` titles by rating count, breaking ties by mean rating."""
    return top_rows(
        stats.select("title", "n_ratings", "mean_rating"),
        leaderboard_order("n_ratings", "mean_rating"),
        n,
    )


def band_leaders(band_totals: DataFrame, n: int = 1) -> DataFrame:
    """Return ``age_band, title, n_ratings, rank`` for the ``n`` most rated titles in each band."""
    counts = band_totals.select("age_band", "title", "n_ratings")
    return top_per_group(counts, ["age_band"], leaderboard_order("n_ratings"), n)


def rank_titles_by_band(band_totals: DataFrame) -> DataFrame:
    """Return ``position, age_band, title, n_ratings, rank`` for all titles in all bands."""
    counts = band_totals.select("age_band", "title", "n_ratings")
    return rank_all(counts, "age_band", leaderboard_order("n_ratings")).select(
        "position", *counts.columns, "rank"
    )


def activity_by_age(readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count readers, active readers and ratings per five-year band, with the median rating count per active reader.

    A reader with several plausible ages is assigned the highest.
    """
    has_user_id = F.col("user_id").isNotNull()
    ages = (
        filter_plausible_ages(readers)
        .filter(has_user_id)
        .groupBy("user_id")
        .agg(F.max("age").alias("age"))
    )
    valid_ratings = ratings.filter(has_user_id & is_finite(F.col("rating")))
    activity = ages.join(
        valid_ratings.groupBy("user_id").agg(F.count("*").alias("activity")),
        "user_id",
        "left",
    )
    return activity.groupBy(five_year_band(F.col("age")).alias("age_band")).agg(
        F.count("*").alias("n_readers"),
        F.count("activity").alias("n_active"),
        F.coalesce(F.sum("activity"), F.lit(0)).alias("n_ratings"),
        count_quantile("activity", 50).alias("median_ratings"),
    )
