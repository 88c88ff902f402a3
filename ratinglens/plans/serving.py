"""Recommendations for requests and readers, and how well they do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import FOCUS_TITLE, MIN_RATINGS, NEIGHBOURS, SEED
from ratinglens.jobs import recommend as jobs
from ratinglens.models import insights, newcomers, variants
from ratinglens.models.recommender import (
    Recommender,
    FallbackTitles,
    deduplicate_requests,
    recommend,
)
from ratinglens.models.titles import TitleModel, sample_title, assign_title_ids
from ratinglens.operators import facts, popularity
from ratinglens.sources.json_records import publish_json
from ratinglens.sources.scratch import new_scratch_path
from ratinglens.sources.store import Store
from ratinglens.sources.tables import Tables


def _fit_model(tables: Tables, min_ratings: int = MIN_RATINGS) -> TitleModel:
    return TitleModel.fit(tables.books, tables.ratings, min_ratings)


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's title is in the model and, if not, why."""
    tables = Tables(spark, data_dir)
    return popularity.resolve_requests(
        tables.books, tables.ratings, tables.title_requests
    )


def recommend_for_requests(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = MIN_RATINGS,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Return the ``k`` most similar titles, with metadata, for each request whose title is in the model."""
    tables = Tables(spark, data_dir)
    return recommend(_fit_model(tables, min_ratings), tables.title_requests, k)


def fallback_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fallback title and a substitution notice for each request with an unknown title."""
    tables = Tables(spark, data_dir)
    titles, n_titles = assign_title_ids(tables.books, tables.ratings)
    fallback_titles = FallbackTitles(
        titles.select("title", F.col("item_id").alias("seed_id")), n_titles
    )
    return fallback_titles.notices(deduplicate_requests(tables.title_requests))


def recommend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notice and the neighbours of a random model title for each unmatched request."""
    tables = Tables(spark, data_dir)
    responses = Recommender.of(_fit_model(tables)).fallbacks(
        deduplicate_requests(tables.title_requests)
    )
    return responses.select("*", F.inline("neighbours")).drop(
        "neighbours", "publisher", "distance"
    )


def answer_requests_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one nested JSON response per request to the output directory."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "responses")
    return jobs.answer_requests(
        spark, _fit_model(tables), tables.title_requests, output
    )


def title_details_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the display metadata of each rated title as JSON records."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output or new_scratch_path(spark, "title-details"))
    return publish_json(
        store, "titles", facts.title_details(tables.books, tables.ratings)
    )


def recommend_random_title(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a smoke test: fit the model, sample a title and write its neighbours as lines of text."""
    tables = Tables(spark, data_dir)
    return jobs.recommend_random_title(
        spark,
        tables.books,
        tables.ratings,
        output or new_scratch_path(spark, "trial-run"),
    )


def random_title(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample one model title uniformly at random. The result is deterministic for a given seed."""
    tables = Tables(spark, data_dir)
    return sample_title(assign_title_ids(tables.books, tables.ratings), seed).select(
        "title", "n_ratings"
    )


def recommendation_lines(
    spark: SparkSession, data_dir: str, title: str = FOCUS_TITLE
) -> DataFrame:
    """Format a title's neighbours as lines of text under a heading."""
    model = _fit_model(Tables(spark, data_dir))
    return jobs.format_recommendations(
        model, model.titles.filter(F.col("title") == title)
    )


def recommend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all editions of each requested title's five nearest neighbours by publication-year vector."""
    tables = Tables(spark, data_dir)
    return variants.recommend_by_year(tables.books, tables.title_requests)


def suggest_titles_for_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest model title by edit distance for unmatched requests with a minor typo."""
    tables = Tables(spark, data_dir)
    return insights.suggest_titles(tables.books, tables.ratings, tables.title_requests)


def reader_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new titles per reader from the neighbours of the titles they rated."""
    return insights.reader_recommendations(_fit_model(Tables(spark, data_dir)))


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five top titles by age band to each registered reader with no positive rating of a model title."""
    tables = Tables(spark, data_dir)
    return newcomers.cold_start_lists(
        _fit_model(tables), tables.books, tables.readers, tables.ratings
    )


def recommender_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a reader's new titles in the feed were recommended based on their earlier ratings."""
    tables = Tables(spark, data_dir)
    return insights.hit_rate(_fit_model(tables), tables.books, tables.rating_feed)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbour lists and requests in which each model title is recommended."""
    tables = Tables(spark, data_dir)
    return insights.compute_title_exposure(_fit_model(tables), tables.title_requests)
