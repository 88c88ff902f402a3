"""Sessionization of user requests.

A *span* is a row of ``user_id, first_at, last_at, title, n_requests``: the requests for one title
within one session. Spans can be merged with later ones, so sessions are updated incrementally.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglens.functions.times import to_micros, micros_between, time_bucket
from ratinglens.operators.skew import skew_join

# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=30)

SPAN_KEY = ("user_id", "first_at", "last_at", "title")


def requests_to_spans(requests: DataFrame) -> DataFrame:
    """Convert each request from a signed-in user to its own span. Expects deduplicated requests."""
    requested_at = F.col("requested_at")
    return requests.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        requested_at.alias("first_at"),
        requested_at.alias("last_at"),
        "title",
        F.lit(1).cast("bigint").alias("n_requests"),
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's spans that are at most ``gap`` apart into sessions.

    Spans that start in the same ``gap``-sized time bucket always share a session. The window processes
    one row per user and bucket, so at the default gap even a crawler adds at most 48 rows a day.
    """
    bucketed_spans = spans.withColumn("slot", time_bucket(F.col("first_at"), gap))
    buckets = bucketed_spans.groupBy("user_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        micros_between(previous_end, F.col("first_at")) > to_micros(gap)
    )
    sessions = (
        buckets.withColumn("first_at", F.when(is_new_session, F.col("first_at")))
        .withColumn("first_at", F.max("first_at").over(user_window))
        .withColumn(
            "last_at", F.max("last_at").over(Window.partitionBy("user_id", "first_at"))
        )
    )
    return sum_span_counts(
        skew_join(
            bucketed_spans.drop("first_at", "last_at"), sessions, ["user_id", "slot"]
        )
    )


def sum_span_counts(spans: DataFrame) -> DataFrame:
    """Sum request counts by span key and drop zero totals. A negative count retracts an earlier span."""
    return (
        spans.groupBy(*SPAN_KEY)
        .agg(F.sum("n_requests").alias("n_requests"))
        .filter(F.col("n_requests") != 0)
    )


def summarise_sessions(spans: DataFrame) -> DataFrame:
    """Aggregate merged spans into one ``user_id, first_at, last_at, n_requests, n_titles`` row per session."""
    return spans.groupBy("user_id", "first_at", "last_at").agg(
        F.sum("n_requests").alias("n_requests"), F.count("title").alias("n_titles")
    )
