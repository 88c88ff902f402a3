"""Streaming jobs that consume the rating feed."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS
from ratinglens.functions.ratings import is_finite, is_valid_rating, nan_to_null
from ratinglens.functions.times import to_micros, micros_between, utc_date
from ratinglens.operators.analytics import (
    band_leaders,
    assign_age_bands,
    leaderboard_order,
)
from ratinglens.operators.popularity import count_ratings_by_title
from ratinglens.operators.ranking import top_per_group
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import (
    sum_totals,
    to_rating_totals,
    deduplicate_with_counts,
    mean_rating,
    positive,
    scale_by_duplicate_count,
    titled,
)
from ratinglens.sources.keyed_table import KeyedTable
from ratinglens.sources.logs import Inbox
from ratinglens.sources.scratch import materialize
from ratinglens.streaming.job import StreamJob
from ratinglens.streaming.tables import RunningSums


class RatingIngest(StreamJob):
    """Validate incoming ratings, writing valid rows to ``accepted`` and invalid rows to ``quarantine``."""

    def __init__(self, feed: Inbox, folder: str, books: DataFrame, readers: DataFrame):
        super().__init__(feed.spark, folder)
        self.ratings = self.store("ratings")
        self._feed = feed
        self._books = books
        self._readers = readers

    def stream(self) -> DataFrame:
        lookup_specs = (self._books, "isbn", "is_listed"), (
            self._readers,
            "user_id",
            "is_registered",
        )
        self._known = [
            self.lookup(df.select(key).distinct().withColumn(flag, F.lit(True)), key)
            for df, key, flag in lookup_specs
        ]
        return self._feed.stream().withColumn("rating", nan_to_null(F.col("rating")))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        isbn_lookup, user_lookup = self._known
        status = (
            F.when(F.col("user_id").isNull() | F.col("isbn").isNull(), "missing_key")
            .when(~is_valid_rating(F.col("rating")).eqNullSafe(True), "bad_rating")
            .when(F.col("is_listed").isNull(), "unknown_isbn")
            .when(F.col("is_registered").isNull(), "unknown_user")
            .otherwise("accepted")
        )
        batch_df = user_lookup.join(isbn_lookup.join(batch_df, "left"), "left").select(
            *batch_df.columns, status.alias("status")
        )
        is_accepted = F.col("status") == "accepted"
        self.ratings.append(
            batch_id,
            accepted=batch_df.filter(is_accepted),
            quarantine=batch_df.filter(~is_accepted),
        )

    def result(self) -> DataFrame:
        accepted, quarantined = self.ratings.read_together("accepted", "quarantine")
        return accepted.unionByName(quarantined).select(
            "event_id", "user_id", "isbn", "rating", "status"
        )


class TitleStats(StreamJob):
    """Maintain each title's rating count and mean rating from registered readers."""

    def __init__(self, feed: Inbox, folder: str, books: DataFrame, readers: DataFrame):
        super().__init__(feed.spark, folder)
        self._totals = RunningSums(self.store("totals"), ["title"])
        self._feed = feed
        self._books = books
        self._readers = readers

    def stream(self) -> DataFrame:
        self._registered = self.lookup(
            deduplicate_with_counts(self._readers, "user_id"), "user_id"
        )
        self._editions = self.lookup(
            deduplicate_with_counts(self._books, "isbn", "title"), "isbn"
        )
        return to_rating_totals(self._feed.stream(), "user_id", "isbn")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        isbn_totals = sum_totals(
            scale_by_duplicate_count(self._registered.join(batch_df)), "isbn"
        )
        self._totals.add(
            batch_id,
            scale_by_duplicate_count(self._editions.join(isbn_totals)).drop("isbn"),
        )

    def result(self) -> DataFrame:
        return self._totals.read().select("title", "n_ratings", mean_rating())


class Leaderboard(StreamJob):
    """Maintain a running count per ``group`` and title, and publish the top rows after each batch.

    A row changes only when its rating count increases, which can only improve its rank. Each batch
    therefore only needs to aggregate the updated rows and rank them against the previous top rows.
    """

    group: str

    def __init__(self, feed: Inbox, folder: str, books: DataFrame):
        super().__init__(feed.spark, folder)
        self.board = self.store("leaders")
        self._totals = RunningSums(self.store("totals"), [self.group, "title"])
        self._feed, self._books = feed, books

    @abstractmethod
    def tallies(self, events: DataFrame) -> DataFrame:
        """Return a batch's rating totals with their ``isbn`` and group columns."""

    @abstractmethod
    def leaders(self, counts: DataFrame) -> DataFrame:
        """Return the top rows of each group with their ``rank``."""

    def stream(self) -> DataFrame:
        self._editions = self.lookup(
            deduplicate_with_counts(self._books, "isbn", "title"), "isbn"
        )
        return self._feed.stream()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        isbn_totals = sum_totals(self.tallies(batch_df), self.group, "isbn")
        deltas = materialize(
            sum_totals(
                scale_by_duplicate_count(self._editions.join(isbn_totals)),
                self.group,
                "title",
            )
        )
        self._totals.add(batch_id, deltas)
        counts = self._totals.read(deltas).select(
            self.group, "title", "n_ratings", mean_rating()
        )
        if self.board.current():
            candidates = counts.unionByName(
                self.board.read("leaders").drop("rank"), allowMissingColumns=True
            )
            counts = top_per_group(
                candidates, [self.group, "title"], [F.desc("n_ratings")], 1
            ).drop("rank")
        self.board.publish("leaders", self.leaders(counts))


class BandLeaders(Leaderboard):
    """Maintain the most rated title for each reader age band."""

    group = "age_band"

    def __init__(self, feed: Inbox, folder: str, books: DataFrame, readers: DataFrame):
        super().__init__(feed, folder, books)
        self._readers = readers

    def stream(self) -> DataFrame:
        self._bands = self.lookup(assign_age_bands(self._readers), "user_id")
        return super().stream()

    def tallies(self, events: DataFrame) -> DataFrame:
        return scale_by_duplicate_count(
            self._bands.join(to_rating_totals(events, "user_id", "isbn"))
        )

    def leaders(self, counts: DataFrame) -> DataFrame:
        return band_leaders(counts)

    def result(self) -> DataFrame:
        return self.board.read("leaders").select("age_band", "title", "n_ratings")


class DailyTopTitles(Leaderboard):
    """Maintain the ``n`` most rated titles for each UTC day, by event time.

    An event counts if it was received within ``lateness`` of its event time. This uses the event's own
    timestamps rather than a watermark, so the result does not depend on micro-batch boundaries.
    """

    group = "rated_on"

    def __init__(
        self,
        feed: Inbox,
        folder: str,
        books: DataFrame,
        n: int = 10,
        lateness: timedelta = timedelta(days=1),
    ):
        super().__init__(feed, folder, books)
        self._n, self._lateness = n, lateness

    def tallies(self, events: DataFrame) -> DataFrame:
        is_on_time = micros_between(
            F.col("rated_at"), F.col("received_at")
        ) <= to_micros(self._lateness)
        valid_events = events.filter(is_on_time & is_finite(F.col("rating")))
        return to_rating_totals(
            valid_events, "isbn", utc_date(F.col("rated_at")).alias("rated_on")
        )

    def leaders(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["rated_on"], leaderboard_order("n_ratings", "mean_rating"), self._n
        )

    def result(self) -> DataFrame:
        return self.board.read("leaders").select(
            "rated_on", "rank", "title", "n_ratings", "mean_rating"
        )


class NewlyPopularTitles(StreamJob):
    """Emit each title once, in the batch where its rating count reaches ``min_ratings``.

    The ``progress`` table stores only the earliest arrival times needed to reach the threshold, so
    at most ``min_ratings`` timestamps per title. Late data can move ``reached_at`` earlier in the
    result, but does not emit the title to ``announcements`` again.
    """

    def __init__(
        self,
        feed: Inbox,
        folder: str,
        books: DataFrame,
        ratings: DataFrame,
        min_ratings: int = MIN_RATINGS,
    ):
        super().__init__(feed.spark, folder)
        self.progress = KeyedTable(
            self.spark, f"{folder}/progress", ["title"], ["batch"]
        )
        self.announcements = self.store("announcements")
        self._feed = feed
        self._books = books
        self._ratings = ratings
        self._min_ratings = min_ratings
        self._n_needed = (min_ratings - F.col("n_before")).cast("int")

    def stream(self) -> DataFrame:
        editions = deduplicate_with_counts(titled(self._books), "isbn", "title")
        with_counts = skew_join(
            editions,
            count_ratings_by_title(self._books, self._ratings),
            "title",
            "left",
            keys_like=self._books,
        )
        below_threshold = with_counts.fillna(0, ["n_ratings"]).filter(
            F.col("n_ratings") < self._min_ratings
        )
        self._waiting = self.lookup(
            below_threshold.withColumnRenamed("n_ratings", "n_before"), "isbn"
        )
        return positive(self._feed.stream()).select("isbn", "received_at")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        repeated_arrival = F.explode(
            F.array_repeat("received_at", F.least("copies", self._n_needed).cast("int"))
        )
        new_arrivals = self._waiting.join(batch_df).select(
            "title", "n_before", repeated_arrival.alias("received_at")
        )
        earliest_arrivals = top_per_group(
            new_arrivals, ["title", "n_before"], ["received_at"], self._min_ratings
        )
        titles = earliest_arrivals.groupBy("title", "n_before").agg(
            F.collect_list("received_at").alias("new")
        )
        if self.progress.exists():
            titles = titles.join(
                self.progress.read().drop("n_before", "batch"), "title", "left"
            )
        else:
            titles = titles.withColumns(
                {"arrivals": F.lit(None), "announced_in": F.lit(None)}
            )
        arrivals = F.slice(
            F.sort_array(F.concat(F.coalesce("arrivals", F.array()), "new")),
            1,
            self._n_needed,
        )
        batch_id_col = F.lit(batch_id).cast("bigint")
        announced_in = F.coalesce(
            "announced_in", F.when(F.size(arrivals) == self._n_needed, batch_id_col)
        )
        updates = {
            "arrivals": arrivals,
            "announced_in": announced_in,
            "batch": batch_id_col,
        }
        self.progress.upsert(batch_id, titles.withColumns(updates).drop("new"))
        self.announcements.append(
            batch_id, titles=self._reached(F.col("announced_in") == batch_id)
        )

    def result(self) -> DataFrame:
        return self._reached(F.col("announced_in").isNotNull())

    def _reached(self, condition: Column) -> DataFrame:
        reached_at = F.array_max("arrivals").alias("reached_at")
        return (
            self.progress.read()
            .filter(condition)
            .select("title", "n_before", reached_at)
        )
