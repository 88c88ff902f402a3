"""Replay the stored logs through the streaming jobs to completion. Reusing ``output`` resumes the previous run."""

from pyspark.sql import DataFrame, SparkSession

from ratinglens.models.titles import TitleModel, get_popular_items
from ratinglens.sources.logs import Inbox
from ratinglens.sources.schemas import RATING_FEED, TITLE_REQUESTS
from ratinglens.sources.scratch import new_scratch_path
from ratinglens.sources.tables import Tables
from ratinglens.streaming.ratings import (
    BandLeaders,
    DailyTopTitles,
    NewlyPopularTitles,
    RatingIngest,
    TitleStats,
)
from ratinglens.streaming.requests import (
    Conversions,
    MissRate,
    RequestAnswers,
    UserSessions,
)


class _ReplayContext(Tables):
    """Input tables, streaming sources for the rating and request logs, and the output directory for one job."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None):
        super().__init__(spark, data_dir)
        self.output = output or new_scratch_path(spark, "stream")

    def feed(self) -> Inbox:
        return Inbox.replaying(self.rating_feed, f"{self.output}/feed", RATING_FEED)

    def requests(self) -> Inbox:
        return Inbox.replaying(
            self.title_requests, f"{self.output}/requests", TITLE_REQUESTS
        )

    def model(self) -> TitleModel:
        return TitleModel.fit(self.books, self.ratings)


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming rating exactly once, quarantining invalid records with a rejection reason."""
    replay = _ReplayContext(spark, data_dir, output)
    return RatingIngest(
        replay.feed(), replay.output, replay.books, replay.readers
    ).catch_up()


def stream_title_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running rating count and mean for each title."""
    replay = _ReplayContext(spark, data_dir, output)
    return TitleStats(
        replay.feed(), replay.output, replay.books, replay.readers
    ).catch_up()


def stream_top_title_by_age_band(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the most rated title in each age band as ratings arrive."""
    replay = _ReplayContext(spark, data_dir, output)
    return BandLeaders(
        replay.feed(), replay.output, replay.books, replay.readers
    ).catch_up()


def stream_daily_top_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the ten most rated titles per day, accepting ratings up to 24 hours late."""
    replay = _ReplayContext(spark, data_dir, output)
    return DailyTopTitles(replay.feed(), replay.output, replay.books).catch_up()


def stream_newly_popular_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which titles reach the popularity threshold through incoming ratings, and when."""
    replay = _ReplayContext(spark, data_dir, output)
    return NewlyPopularTitles(
        replay.feed(), replay.output, replay.books, replay.ratings
    ).catch_up()


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve each incoming request from a model that is fitted once at startup."""
    replay = _ReplayContext(spark, data_dir, output)
    return RequestAnswers(replay.requests(), replay.output, replay.model).catch_up()


def stream_request_miss_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the hourly fraction of requests for titles that are not in the model."""
    replay = _ReplayContext(spark, data_dir, output)
    return MissRate(
        replay.requests(),
        replay.output,
        get_popular_items(replay.books, replay.ratings),
    ).catch_up()


def stream_request_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise requests from signed-in users, counting requests and distinct titles per session."""
    replay = _ReplayContext(spark, data_dir, output)
    return UserSessions(replay.requests(), replay.output).catch_up()


def stream_request_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find recommended titles that the same user rated within 24 hours after the request."""
    replay = _ReplayContext(spark, data_dir, output)
    neighbours = replay.model().neighbours()
    return Conversions(
        replay.requests(), replay.feed(), replay.output, replay.books, neighbours
    ).catch_up()
