"""Incremental batch updates for the catalogue, the ratings and the model.

Every batch has an id. Batches are atomic and idempotent: an interrupted batch has no effect, and a
replayed batch is skipped. Write cost is proportional to the batch size, not the table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS
from ratinglens.functions.ratings import is_valid_rating
from ratinglens.models.titles import TitleModel, compute_mean_cells
from ratinglens.operators.cosine import VectorSpace
from ratinglens.operators.ranking import number_rows
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import (
    sum_totals,
    is_popular,
    merge_totals_exprs,
    positive,
    aggregate_positive_ratings,
    aggregate_by_item_and_reader,
    build_title_keys,
)
from ratinglens.sources.keyed_table import KeyedTable
from ratinglens.sources.schemas import DETAIL_COLUMNS, EDITION_COLUMNS
from ratinglens.sources.scratch import materialize, scratch_scope
from ratinglens.sources.store import Commit, Store


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return distinct ``event_id, user_id, isbn, rating`` rows, dropping redelivered events."""
    return events.select("event_id", "user_id", "isbn", "rating").distinct()


class Catalogue:
    """Table of the latest catalogue record for each ISBN."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["isbn"], ["updated_at", "update_id"])

    def start_from(self, books: DataFrame) -> None:
        """Initialise the table with the first catalogue row per ISBN, unless it already exists."""
        entry = F.min_by(F.struct(*EDITION_COLUMNS), "book_seq").alias("entry")
        first_rows = books.filter(F.col("isbn").isNotNull()).groupBy("isbn").agg(entry)
        self.table.create(
            first_rows.select(
                "entry.*",
                F.lit(None).cast("bigint").alias("update_id"),
                F.lit(None).cast("timestamp").alias("updated_at"),
                F.lit(False).alias("is_deleted"),
            )
        )

    def merge(self, batch_id: str | int, updates: DataFrame) -> None:
        """Apply full-row upserts and deletes. Deletes are kept as tombstones so they supersede older updates."""
        changes = updates.filter(F.col("isbn").isNotNull())
        self.table.upsert(
            batch_id,
            changes.select(*EDITION_COLUMNS, "update_id", "updated_at", "is_deleted"),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted records, each with its latest ``update_id``."""
        return (
            self.table.read()
            .filter(~F.col("is_deleted"))
            .select(*EDITION_COLUMNS, "update_id")
        )


class CurrentRatings:
    """Table of the latest rating (0 to 10) for each user and edition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ["user_id", "isbn"], ["rated_at", "event_id"]
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialise the table with the mean rating per user and ISBN, unless it already exists."""
        mean_ratings = (
            self._valid(ratings)
            .groupBy("user_id", "isbn")
            .agg(F.avg("rating").alias("rating"))
        )
        null_event_columns = {
            "event_id": F.lit(None).cast("bigint"),
            "rated_at": F.lit(None).cast("timestamp"),
        }
        self.table.create(mean_ratings.withColumns(null_event_columns))

    def merge(self, batch_id: str | int, events: DataFrame) -> None:
        """Upsert the latest event per user and ISBN. A null ``rated_at`` falls back to ``received_at``."""
        rated_at = F.coalesce("rated_at", "received_at").alias("rated_at")
        self.table.upsert(
            batch_id,
            self._valid(events).select(
                "user_id", "isbn", "rating", "event_id", rated_at
            ),
        )

    def read(self) -> DataFrame:
        """Return ``user_id, isbn, rating`` and the ``event_id`` that set the rating, if any."""
        return self.table.read().drop("rated_at")

    @staticmethod
    def _valid(ratings: DataFrame) -> DataFrame:
        return ratings.filter(
            F.col("user_id").isNotNull()
            & F.col("isbn").isNotNull()
            & is_valid_rating(F.col("rating"))
        )


class RefreshableModel:
    """A title model that is updated incrementally, without rescanning historical ratings.

    The state holds a snapshot of the initial catalogue, plus sums and counts for all titles so that a
    title below the threshold can cross it later. The model is published to the ``model`` directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._state = Store(spark, f"{path}/state")
        self.model_path = f"{path}/model"

    def start_from(self, books: DataFrame, ratings: DataFrame) -> None:
        """Initialise the state from historical ratings, unless it already exists."""
        if not self._state.current():
            with self._state.snapshot() as commit:
                catalogue = commit.write(
                    "catalogue",
                    books.select("book_seq", "isbn", "title", *DETAIL_COLUMNS),
                )
                self._write_sums(
                    commit,
                    catalogue,
                    commit.write("keys", build_title_keys(books)),
                    ratings,
                )

    def merge(self, batch_id: str | int, events: DataFrame) -> None:
        """Add a batch of events, deduplicated against previous batches."""
        if self._state.has_batch(batch_id):
            return
        new_events = deduplicate_events(positive(events))
        previous_batches = self._state.current()[1:]
        if previous_batches:
            new_events = new_events.join(
                self._state.read("events", previous_batches).select("event_id"),
                "event_id",
                "left_anti",
            )
        with self._state.batch(batch_id) as commit:
            self._write_sums(
                commit,
                self._initial("catalogue"),
                self._initial("keys"),
                commit.write("events", new_events),
            )

    @scratch_scope()
    def publish(self, min_ratings: int = MIN_RATINGS) -> DataFrame:
        """Save the current model and report each title's changes since the initial snapshot.

        Returns ``title, n_ratings, n_added, n_readers, norm, is_new``.
        """
        totals = self._state.read("totals").groupBy("title").agg(*merge_totals_exprs())
        popular_titles = totals.filter(is_popular(min_ratings)).join(
            self._initial("keys").toDF("title", "key"), "title"
        )
        items, n_items = number_rows(
            popular_titles.select("title", "n_ratings", "book_seq", "key"),
            ["title"],
            "item_id",
        )
        cell_totals = self._state.read("cells").withColumnRenamed("item_id", "key")
        cell_totals = sum_totals(
            skew_join(cell_totals, items.select("key", "item_id"), "key"),
            "item_id",
            "user_id",
        )
        space = VectorSpace(
            items.drop("key"), materialize(compute_mean_cells(cell_totals)), n_items
        )
        saved_model = TitleModel(space, self._initial("catalogue")).save(
            self.model_path
        )

        initial_totals = self._initial("totals").select(
            "title",
            F.col("n_ratings").alias("n_before"),
            is_popular(min_ratings).alias("was_popular"),
        )
        return saved_model.catalogue.join(initial_totals, "title", "left").select(
            "title",
            "n_ratings",
            (F.col("n_ratings") - F.coalesce("n_before", F.lit(0))).alias("n_added"),
            "n_readers",
            "norm",
            (~F.col("was_popular").eqNullSafe(True)).alias("is_new"),
        )

    def _initial(self, table: str) -> DataFrame:
        return self._state.read(table, self._state.current()[:1])

    @staticmethod
    def _write_sums(
        commit: Commit, catalogue: DataFrame, title_keys: DataFrame, ratings: DataFrame
    ) -> None:
        commit.write("totals", aggregate_positive_ratings(catalogue, ratings))
        commit.write(
            "cells",
            aggregate_by_item_and_reader(catalogue, positive(ratings), title_keys),
        )
