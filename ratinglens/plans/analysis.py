"""Queries for reader ages, title statistics and leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from ratinglens.defaults import FOCUS_TITLE
from ratinglens.jobs import report
from ratinglens.operators import analytics, audiences, scores
from ratinglens.sources.scratch import new_scratch_path
from ratinglens.sources.tables import Tables


def _load_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.books, tables.readers, tables.ratings


def _load_books_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.books, tables.ratings


def exploratory_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the full report: data profiles, age distribution, leaderboards, top title per age band and a spot check."""
    return report.exploratory_report(
        spark,
        *_load_star_schema(spark, data_dir),
        output or new_scratch_path(spark, "report")
    )


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readers with a plausible age per five-year band, ordered lexicographically by band label."""
    return analytics.age_distribution(Tables(spark, data_dir).readers)


def reader_activity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active readers and their ratings per five-year age band."""
    tables = Tables(spark, data_dir)
    return analytics.activity_by_age(tables.readers, tables.ratings)


def title_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's mean rating across all raters."""
    return analytics.mean_ratings_by_title(
        *_load_books_and_ratings(spark, data_dir)
    ).drop("n_ratings")


def top_mean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles with the highest mean rating across all raters."""
    return analytics.top_mean_titles(title_means(spark, data_dir))


def title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rating count and mean rating among registered readers."""
    return analytics.title_stats(*_load_star_schema(spark, data_dir))


def single_title_stats(
    spark: SparkSession, data_dir: str, title: str = FOCUS_TITLE
) -> DataFrame:
    """Compute the rating count and mean rating of ``title`` among registered readers."""
    return analytics.single_title_stats(*_load_star_schema(spark, data_dir), title)


def best_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest rated titles among registered readers."""
    return analytics.best_titles(title_stats(spark, data_dir))


def best_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest rated title among registered readers."""
    return analytics.best_titles(title_stats(spark, data_dir), n=1)


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most rated titles among registered readers."""
    return analytics.most_rated_titles(title_stats(spark, data_dir))


def most_rated_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rated title among registered readers."""
    return analytics.most_rated_titles(title_stats(spark, data_dir), n=1)


def band_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by broad age band and title."""
    return analytics.aggregate_by_band_and_title(
        *_load_star_schema(spark, data_dir)
    ).drop("rating_sum")


def band_title_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by rating count within each broad age band."""
    return analytics.rank_titles_by_band(band_title_counts(spark, data_dir))


def top_title_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rated title in each broad age band."""
    return analytics.band_leaders(band_title_counts(spark, data_dir)).drop("rank")


def top_titles_by_band(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` most rated titles in each broad age band."""
    return analytics.band_leaders(band_title_counts(spark, data_dir), n)


def weighted_best_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by Bayesian average, so titles with only a few perfect ratings do not dominate."""
    return scores.rank_titles_by_weighted_rating(
        *_load_books_and_ratings(spark, data_dir)
    )


def popularity_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings by title popularity tier."""
    return scores.summarise_scores_by_popularity(
        *_load_books_and_ratings(spark, data_dir)
    )


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's mean rating, adjusted for reader bias."""
    return scores.compute_bias_adjusted_ratings(
        *_load_books_and_ratings(spark, data_dir)
    )


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's title count, reader count, rating statistics and most rated title."""
    return audiences.author_stats(*_load_books_and_ratings(spark, data_dir))


def publisher_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up positive ratings by publisher and decade, with subtotals and a grand total."""
    return audiences.publisher_decade_totals(*_load_books_and_ratings(spark, data_dir))
