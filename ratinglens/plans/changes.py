"""Incremental queries that apply change logs to stored tables and models in batches, and report the effects."""

from pyspark.sql import DataFrame, SparkSession

from ratinglens.jobs.upkeep import (
    Catalogue,
    CurrentRatings,
    RefreshableModel,
    deduplicate_events,
)
from ratinglens.models.insights import diff_neighbours
from ratinglens.models.titles import TitleModel, counts_before_and_after
from ratinglens.operators import popularity
from ratinglens.sources.logs import split_into_batches
from ratinglens.sources.scratch import new_scratch_path
from ratinglens.sources.tables import Tables


def merge_book_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all inserts, updates and deletes to the catalogue and return one row per ISBN."""
    tables = Tables(spark, data_dir)
    catalogue = Catalogue(spark, output or new_scratch_path(spark, "catalogue"))
    catalogue.start_from(tables.books)
    for batch_id, updates in split_into_batches(
        tables.book_updates, "update_id"
    ).items():
        catalogue.merge(batch_id, updates)
    catalogue.table.compact()
    return catalogue.read()


def upsert_feed_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the rating feed and return the latest rating for each user and edition."""
    tables = Tables(spark, data_dir)
    current_ratings = CurrentRatings(
        spark, output or new_scratch_path(spark, "current-ratings")
    )
    current_ratings.start_from(tables.ratings)
    for batch_id, events in split_into_batches(
        tables.rating_feed, "received_at"
    ).items():
        current_ratings.merge(batch_id, events)
    current_ratings.table.compact()
    return current_ratings.read()


def refresh_title_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a saved model from the rating feed and return its titles, flagging newly added ones."""
    tables = Tables(spark, data_dir)
    model = RefreshableModel(
        spark, output or new_scratch_path(spark, "refreshed-model")
    )
    model.start_from(tables.books, tables.ratings)
    for batch_id, events in split_into_batches(
        tables.rating_feed, "received_at"
    ).items():
        model.merge(batch_id, events)
    return model.publish()


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles whose rating count in the feed most exceeds the count expected from historical ratings."""
    tables = Tables(spark, data_dir)
    return popularity.find_trending_titles(
        tables.books, tables.ratings, deduplicate_events(tables.rating_feed)
    )


def neighbour_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations that are added, removed or re-ranked when the feed is appended to the ratings."""
    tables = Tables(spark, data_dir)
    new_ratings = deduplicate_events(tables.rating_feed)
    all_ratings = tables.ratings.unionByName(new_ratings, allowMissingColumns=True)
    old_totals, new_totals = counts_before_and_after(
        tables.books, tables.ratings, new_ratings
    )
    old_neighbours = TitleModel.fit(
        tables.books, tables.ratings, totals=old_totals
    ).neighbours()
    new_neighbours = TitleModel.fit(
        tables.books, all_ratings, totals=new_totals
    ).neighbours()
    return diff_neighbours(old_neighbours, new_neighbours)
