"""Bayesian averages, bias-adjusted ratings and rating statistics by popularity tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS
from ratinglens.functions.ratings import UNSCORED, is_valid_rating
from ratinglens.operators.analytics import leaderboard_order
from ratinglens.operators.packs import Columns
from ratinglens.operators.parts import Links, Part
from ratinglens.operators.ranking import top_rows
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import (
    sum_totals,
    map_ratings_to_items,
    mean_rating,
    positive,
    aggregate_positive_ratings,
    build_title_keys,
)
from ratinglens.sources.scratch import iterate, materialize

MAX_LOW_SCORE = 5


def rank_titles_by_weighted_rating(
    books: DataFrame, ratings: DataFrame, prior_ratings: int = MIN_RATINGS, n: int = 10
) -> DataFrame:
    """Return the top ``n`` titles by Bayesian average, adding ``prior_ratings`` pseudo-ratings at the global mean."""
    title_totals = materialize(
        aggregate_positive_ratings(books, ratings).select(
            "title", "n_ratings", "rating_sum"
        )
    )
    prior_sum = prior_ratings * _compute_global_mean(title_totals)
    weighted = (
        (F.col("rating_sum") + prior_sum) / (F.col("n_ratings") + prior_ratings)
    ).alias("weighted_rating")
    scored = title_totals.select("title", "n_ratings", mean_rating(), weighted)
    return top_rows(scored, leaderboard_order(F.round("weighted_rating", 9)), n)


def summarise_scores_by_popularity(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the mean score and the unscored and low rating shares per popularity tier (1-9 ratings, 10-99, ...)."""
    rating = F.col("rating")
    per_isbn = (
        ratings.filter(is_valid_rating(rating))
        .groupBy("isbn")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(rating == UNSCORED).alias("n_zero"),
            F.count_if((rating > UNSCORED) & (rating <= MAX_LOW_SCORE)).alias("n_low"),
            F.sum(rating).alias("rating_sum"),
        )
    )
    sums = [F.sum(name).alias(name) for name in per_isbn.drop("isbn").columns]
    titles = (
        skew_join(books.select("isbn", "title"), per_isbn, "isbn")
        .groupBy("title")
        .agg(*sums)
    )
    n_digits = F.length(F.col("n_ratings").cast("string"))
    tiers = titles.groupBy(F.pow(F.lit(10), n_digits - 1).cast("bigint").alias("tier"))
    return tiers.agg(F.count("*").alias("n_titles"), *sums).select(
        "tier",
        "n_titles",
        "n_ratings",
        (F.col("n_zero") / F.col("n_ratings")).alias("zero_share"),
        (F.col("n_low") / F.col("n_ratings")).alias("low_share"),
        F.try_divide("rating_sum", F.col("n_ratings") - F.col("n_zero")).alias(
            "mean_score"
        ),
    )


def compute_bias_adjusted_ratings(
    books: DataFrame,
    ratings: DataFrame,
    title_damping: float = 10,
    reader_damping: float = 15,
    passes: int = 10,
) -> DataFrame:
    """Adjust mean ratings for reader bias, returning ``title, n_ratings, mean_rating, adjusted_rating``.

    Each pass alternates between estimating title biases and reader biases, fitting each to the
    other's residuals. Damping shrinks biases estimated from few ratings towards 0.
    """
    titles = materialize(build_title_keys(books))
    item_ratings = materialize(map_ratings_to_items(books, positive(ratings), titles))
    global_mean = _compute_global_mean(item_ratings)
    links = Links(item_ratings)

    def sum_residuals(part: Part, title_biases: Columns) -> Columns:
        n_ratings, rating_sum = part.columns
        residual = rating_sum - n_ratings * global_mean
        if title_biases:
            reader_residual = part.per_reader(
                residual - n_ratings * title_biases[0][part.item]
            )
            residual -= (
                n_ratings
                * (reader_residual / (reader_damping + part.per_reader(n_ratings)))[
                    part.reader
                ]
            )
        return part.per_item(residual), part.per_item(n_ratings)

    def update_biases(title_biases: DataFrame | None) -> DataFrame:
        sums = links.sums(title_biases, sum_residuals)
        return links.values(
            sums, lambda lane, ids, totals: [totals[0] / (title_damping + totals[1])]
        )

    title_biases = (
        iterate(update_biases(None), update_biases, passes - 2) if passes > 1 else None
    )
    final_sums = links.sums(
        title_biases,
        lambda part, biases: [
            *sum_residuals(part, biases),
            part.per_item(part.columns[1]),
        ],
    )
    residual, n_ratings, rating_sum = (F.col("vector")[index] for index in range(3))
    return titles.join(materialize(links.item_rows(final_sums)), "item_id").select(
        "title",
        n_ratings.cast("bigint").alias("n_ratings"),
        (rating_sum / n_ratings).alias("mean_rating"),
        (global_mean + residual / (title_damping + n_ratings)).alias("adjusted_rating"),
    )


def _compute_global_mean(rating_totals: DataFrame) -> float:
    return sum_totals(rating_totals).select(mean_rating()).first()["mean_rating"] or 0.0
