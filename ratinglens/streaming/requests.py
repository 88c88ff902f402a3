"""Streaming jobs that consume the recommendation request log."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import NEIGHBOURS, SEED
from ratinglens.functions.times import to_micros, micros_between, time_bucket
from ratinglens.models.recommender import Recommender
from ratinglens.models.titles import TitleModel
from ratinglens.operators.skew import skew_join
from ratinglens.operators.visits import (
    SESSION_GAP,
    sum_span_counts,
    merge_spans,
    requests_to_spans,
    summarise_sessions,
)
from ratinglens.sources.keyed_table import COMPACTION_THRESHOLD
from ratinglens.sources.logs import Inbox
from ratinglens.streaming.job import StreamJob
from ratinglens.streaming.tables import RunningSums

# Join keys for matching recommendations to ratings.
_CONVERSION_JOIN_KEYS = ["user_id", "shown", "slot"]


class RequestAnswers(StreamJob):
    """Generate recommendations for incoming requests and append them to the ``answers`` table.

    ``get_model`` is only called before the first start. Its recommendation lists are saved with the job,
    so a resumed job returns the same recommendations even if the ratings have changed.
    """

    def __init__(
        self,
        requests: Inbox,
        folder: str,
        get_model: Callable[[], TitleModel],
        k: int = NEIGHBOURS,
        seed: int = SEED,
    ):
        super().__init__(requests.spark, folder)
        self.answers = self.store("answers")
        self._requests = requests
        self._get_model = get_model
        self._k = k
        self._seed = seed

    def stream(self) -> DataFrame:
        recommender_store = self.store("lists")
        if recommender_store.current():
            recommender = Recommender.load(
                self.spark, recommender_store.path, self._seed
            )
        else:
            recommender = Recommender.of(self._get_model(), self._k, self._seed).save(
                recommender_store.path
            )
        self._stand_ins = recommender.stand_ins
        self._known = self.lookup(self._stand_ins.titles, "title")
        self._lists = self.lookup(
            recommender.lists.selectExpr("seed_id", "neighbours.title AS titles"),
            "seed_id",
        )
        return self._requests.stream().select("request_id", "title")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with_seed_ids = self._stand_ins.fill(self._known.join(batch_df, "left"))
        titles = F.coalesce("titles", F.array())
        is_fallback = F.col("is_fallback")
        # Sort so identical recommendations are adjacent and compress well, regardless of cardinality.
        recommendations = self._lists.join(with_seed_ids, "left").sortWithinPartitions(
            "seed_id", "request_id"
        )
        answers = recommendations.select(
            "request_id",
            is_fallback,
            F.when(is_fallback, F.array()).otherwise(titles).alias("recommended"),
            F.when(is_fallback, titles).otherwise(F.array()).alias("substitutes"),
        )
        self.answers.append(batch_id, answers=answers)

    def result(self) -> DataFrame:
        return self.answers.read("answers")


class MissRate(StreamJob):
    """Track the fraction of requests per UTC hour whose title is not in ``known_titles``."""

    def __init__(self, requests: Inbox, folder: str, known_titles: DataFrame):
        super().__init__(requests.spark, folder)
        self._totals = RunningSums(self.store("totals"), ["hour_start"])
        self._requests = requests
        self._known_titles = known_titles

    def stream(self) -> DataFrame:
        self._known = self.lookup(
            self._known_titles.select("title", F.lit(True).alias("is_known")), "title"
        )
        return self._requests.stream()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        request_counts = batch_df.groupBy(
            F.window("requested_at", "1 hour"), "title"
        ).agg(F.count("*").alias("n_requests"))
        n_missed = (
            F.when(F.col("is_known"), 0)
            .otherwise(F.col("n_requests"))
            .alias("n_missed")
        )
        hour_start = F.col("window.start").alias("hour_start")
        self._totals.add(
            batch_id,
            self._known.join(request_counts, "left").select(
                hour_start, "n_requests", n_missed
            ),
        )

    def result(self) -> DataFrame:
        return self._totals.read().withColumn(
            "miss_rate", F.col("n_missed") / F.col("n_requests")
        )


class UserSessions(StreamJob):
    """Sessionize requests from signed-in users. Arbitrarily late requests can extend or merge sessions.

    Spark's session windows need a watermark, which would drop late requests, so sessions are stored in
    the ``spans`` table instead. Each batch reads only the spans within its time range, retracts those
    it changes and appends the merged spans.
    """

    def __init__(
        self,
        requests: Inbox,
        folder: str,
        gap: timedelta = SESSION_GAP,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(requests.spark, folder)
        self.visits = self.store("visits")
        self._requests = requests
        self._gap = gap
        self._compact_after = compact_after

    def stream(self) -> DataFrame:
        return requests_to_spans(self._requests.stream())

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_spans = (
            self._stored_near(batch_df) if self.visits.current() else batch_df.limit(0)
        )
        retractions = existing_spans.withColumn("n_requests", -F.col("n_requests"))
        merged_spans = merge_spans(existing_spans.unionByName(batch_df), self._gap)
        self.visits.append(
            batch_id, spans=sum_span_counts(merged_spans.unionByName(retractions))
        )
        if len(self.visits.current()) > self._compact_after:
            # Sort by time so that later batches can skip most of the snapshot.
            self.visits.publish(
                "spans",
                sum_span_counts(self.visits.read("spans")).orderBy(
                    "last_at", "user_id"
                ),
            )

    def result(self) -> DataFrame:
        return summarise_sessions(sum_span_counts(self.visits.read("spans")))

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        gap_micros = to_micros(self._gap)
        bounds = batch_df.agg(
            F.unix_micros(F.min("first_at")) - gap_micros,
            F.unix_micros(F.max("last_at")) + gap_micros,
        ).first()
        start, end = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
        spans_in_range = self.visits.read("spans").filter(
            (F.col("last_at") >= start) & (F.col("first_at") <= end)
        )
        return sum_span_counts(
            skew_join(
                spans_in_range,
                batch_df.select("user_id").distinct(),
                "user_id",
                "left_semi",
            )
        )


class Conversions(StreamJob):
    """Find conversions, where a user rates a recommended title within ``window`` after their request.

    ``neighbours`` has the columns ``query_title, rank, title``. The streams are joined on user, title and
    time bucket, which limits join fan-out for highly active users. Either side can arrive arbitrarily
    late, so both are stored, and each batch reads only the buckets within its time range.
    """

    def __init__(
        self,
        requests: Inbox,
        feed: Inbox,
        folder: str,
        books: DataFrame,
        neighbours: DataFrame,
        window: timedelta = timedelta(days=1),
    ):
        super().__init__(requests.spark, folder)
        self.conversions = self.store("conversions")
        self._requests, self._feed = requests, feed
        self._books = books
        self._neighbours = neighbours
        self._window = window

    def stream(self) -> DataFrame:
        recommendations = self._neighbours.select("query_title", "title", "rank").toDF(
            "title", "shown", "rank"
        )
        editions = self._books.select("isbn", F.col("title").alias("shown"))
        editions = skew_join(
            editions, recommendations.select("shown").distinct(), "shown", "left_semi"
        ).distinct()
        self._lists, self._editions = self.lookup(
            recommendations, "title"
        ), self.lookup(editions, "isbn")
        events = self._requests.stream().unionByName(
            self._feed.stream(), allowMissingColumns=True
        )
        return events.dropna(subset=["user_id"]).drop("rating", "received_at")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.conversions.has_batch(batch_id):
            return
        bucket = F.col("slot")
        batch_df = batch_df.withColumn(
            "slot", time_bucket(F.coalesce("requested_at", "rated_at"), self._window)
        )
        impressions = self._lists.join(batch_df.dropna(subset=["request_id"]))
        impressions = impressions.select(
            *_CONVERSION_JOIN_KEYS, "request_id", "requested_at", "rank"
        )
        ratings = self._editions.join(batch_df.dropna(subset=["rated_at"])).select(
            *_CONVERSION_JOIN_KEYS, "event_id", "rated_at"
        )
        min_bucket, max_bucket = batch_df.agg(
            F.min(bucket) - 1, F.max(bucket) + 1
        ).first()
        with self.conversions.batch(batch_id) as commit:
            impressions, ratings = commit.write(
                "offers", impressions
            ), _expand_to_previous_time_bucket(commit.write("ratings", ratings))
            pairs = impressions.join(ratings, _CONVERSION_JOIN_KEYS)
            if self.conversions.current():
                history = self.conversions.read_together("offers", "ratings")
                prior_impressions, prior_ratings = (
                    df.filter(bucket.between(F.lit(min_bucket), F.lit(max_bucket)))
                    for df in history
                )
                pairs = pairs.union(
                    impressions.join(
                        _expand_to_previous_time_bucket(prior_ratings),
                        _CONVERSION_JOIN_KEYS,
                    )
                )
                pairs = pairs.union(
                    prior_impressions.join(ratings, _CONVERSION_JOIN_KEYS)
                )
            is_in_window = micros_between(
                F.col("requested_at"), F.col("rated_at")
            ).between(1, to_micros(self._window))
            # All matches for a request and event pair appear in the batch where the second of the two arrives.
            matches = pairs.filter(is_in_window).groupBy(
                "request_id", "event_id", "user_id"
            )
            commit.write("conversions", matches.agg(F.min("rank").alias("best_rank")))

    def result(self) -> DataFrame:
        return self.conversions.read("conversions")


def _expand_to_previous_time_bucket(ratings: DataFrame) -> DataFrame:
    """Emit each rating in its own and the previous time bucket, to avoid replicating the much larger impressions side."""
    return ratings.withColumn("slot", F.explode(F.array(F.col("slot") - 1, "slot")))
