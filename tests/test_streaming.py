"""Check streaming recovery from a crash just before the checkpoint commit, with duplicate and late events."""

import re
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ratinglens import cli
from ratinglens.models.titles import TitleModel
from ratinglens.sources.logs import Inbox
from ratinglens.sources.schemas import (
    BOOKS,
    RATING_FEED,
    RATINGS,
    READERS,
    TITLE_REQUESTS,
)
from ratinglens.streaming.job import StreamJob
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
from ratinglens.streaming.tables import LookupTable
from tests.shelf import BOOK_ROWS, RATING_ROWS, READER_ROWS
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    write_table,
)

BETA = "0000000004"
GAMMA = "0000000005"
RARE = "0000000009"


def at(minutes):
    return datetime(2024, 3, 10, 12, tzinfo=UTC) + timedelta(minutes=minutes)


def make_event(event_id, user_id, isbn, rating, minutes=0, delay=0):
    return event_id, user_id, isbn, rating, at(minutes), at(minutes + delay)


class StreamHarness:
    """Provide two streaming file sources, the static tables, and an output directory for the job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.shuffle.partitions", "2")
        self.folder = base_dir
        self.output = str(base_dir / "job")
        self.feed = Inbox(self.spark, str(base_dir / "feed"), RATING_FEED)
        self.requests = Inbox(self.spark, str(base_dir / "requests"), TITLE_REQUESTS)
        self.books = make_df(self.spark, BOOKS, BOOK_ROWS)
        self.readers = make_df(self.spark, READERS, READER_ROWS)
        self.ratings = make_df(self.spark, RATINGS, RATING_ROWS)

    def deliver(self, batch_number, **arrivals):
        for source, rows in arrivals.items():
            write_table(
                self.folder / source / f"{batch_number}.parquet",
                getattr(self, source).layout,
                rows,
            )

    def run_with_a_crash(self, make_job, first_batch, second_batch):
        """Process ``first_batch``, delete its checkpoint commit to simulate a crash, and resume with ``second_batch``."""
        self.deliver(1, **first_batch)
        make_job().start().awaitTermination()
        for commit_file in (self.folder / "job" / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        self.deliver(2, **second_batch)
        return make_job().catch_up()


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_each_rating_is_accepted_or_quarantined_once(rig):
    first_batch = [
        make_event(1, 1, BETA, 0),
        make_event(2, None, BETA, 5),
        make_event(3, 1, "?", float("nan")),
    ]
    second_batch = [*first_batch, make_event(4, 1, "?", 5), make_event(5, 99, BETA, 5)]
    result_df = rig.run_with_a_crash(
        lambda: RatingIngest(rig.feed, rig.output, rig.books, rig.readers),
        {"feed": first_batch},
        {"feed": second_batch},
    )
    statuses = ["accepted", "missing_key", "bad_rating", "unknown_isbn", "unknown_user"]
    assert_rows(result_df.select("event_id", "status"), enumerate(statuses, 1))


def test_ingest_deduplicates_heavily_repeated_event_without_broadcasts(rig):
    rig.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rig.deliver(
        1, feed=[*[make_event(1, 1, BETA, 5)] * 3000, make_event(2, 99, BETA, 5)]
    )
    result_df = RatingIngest(rig.feed, rig.output, rig.books, rig.readers).catch_up()
    assert_rows(
        result_df, [(1, 1, BETA, 5.0, "accepted"), (2, 99, BETA, 5.0, "unknown_user")]
    )


def test_newly_skewed_key_is_salted_without_shuffling_lookup_table(
    no_broadcast, scratch_tables
):
    editions = LookupTable(
        no_broadcast.range(9000).selectExpr("id AS isbn", "-id AS title"), "isbn"
    )
    uniform_df = editions.join(no_broadcast.range(9000).toDF("isbn"))
    skewed_df = editions.join(
        no_broadcast.range(9000).selectExpr("IF(id % 3 = 0, 7, id) AS isbn", "id")
    )
    assert "_salt" not in get_physical_plan(
        uniform_df
    ) and "_salt" in get_physical_plan(skewed_df)
    assert skewed_df.filter("title = -isbn").count() == 9000
    assert (
        "Exchange"
        not in re.search("(?s)LeftSemi(.*?)InMemoryTableScan", scratch_tables[-1].plan)[
            1
        ]
    )
    editions.release()


def test_replay_delivers_duplicate_and_late_events_in_later_batches(rig):
    events = [
        *(make_event(number, 1, BETA, 5, number) for number in range(7)),
        make_event(0, 1, BETA, 5),
        make_event(9, 1, BETA, 5, -9),
    ]
    source = Inbox.replaying(
        make_df(rig.spark, RATING_FEED, events).coalesce(1),
        str(rig.folder / "replay"),
        RATING_FEED,
    )
    files = rig.folder.glob("replay/*/events/*.parquet")
    batches = sorted(pq.read_table(file)["event_id"].to_pylist() for file in files)
    assert source.files_per_batch == 1 and batches == [[0, 1, 2], [3, 4, 5], [6, 0, 9]]


def test_title_stats_accumulate_across_restarts(rig):
    first_batch = [make_event(1, 1, BETA, 4), make_event(2, 1, GAMMA, None)]
    result_df = rig.run_with_a_crash(
        lambda: TitleStats(rig.feed, rig.output, rig.books, rig.readers),
        {"feed": first_batch},
        {"feed": [*first_batch, make_event(3, 1, BETA, 0, -90_000)]},
    )
    assert_rows(result_df, [("Beta", 2, 2.0), ("Gamma", 0, None)])


def test_running_job_updates_output_table_after_each_batch(rig):
    (rig.folder / "feed").mkdir()
    job = TitleStats(rig.feed, rig.output, rig.books, rig.readers)
    query = job.start(every="100 milliseconds")
    try:
        for number, (rating, mean) in enumerate([(4, 4.0), (8, 6.0)], 1):
            make_df(
                rig.spark, RATING_FEED, [make_event(number, 1, BETA, rating)]
            ).write.mode("append").parquet(rig.feed.path)
            # Wait twice, since a directory listing that started before the file arrived can end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(job.result(), [("Beta", number, mean)])
    finally:
        query.stop()


def test_age_band_top_title_is_retained_until_outranked(rig):
    first_batch = [
        make_event(1, 1, BETA, 4),
        make_event(2, 1, GAMMA, 4),
        make_event(3, 3, RARE, 4),
    ]
    result_df = rig.run_with_a_crash(
        lambda: BandLeaders(rig.feed, rig.output, rig.books, rig.readers),
        {"feed": first_batch},
        {"feed": [first_batch[0], make_event(4, 1, GAMMA, 0)]},
    )
    assert_rows(result_df, [("10-20", "Gamma", 2), ("21-30", "Rare", 1)])


def test_one_day_lateness_threshold_is_inclusive(rig):
    second_batch = [
        make_event(3, 1, GAMMA, 2, delay=24 * 60),
        make_event(4, 1, BETA, 9, delay=24 * 60 + 1),
    ]
    result_df = rig.run_with_a_crash(
        lambda: DailyTopTitles(rig.feed, rig.output, rig.books, n=1),
        {
            "feed": [
                make_event(1, 1, BETA, 9),
                make_event(2, 1, GAMMA, 4),
                make_event(5, 1, RARE, 1, 14 * 24 * 60),
            ]
        },
        {"feed": second_batch},
    )
    assert_rows(
        result_df,
        [
            (date(2024, 3, 10), 1, "Gamma", 2, 3.0),
            (date(2024, 3, 24), 1, "Rare", 1, 1.0),
        ],
    )


def test_title_is_announced_once_when_late_event_changes_threshold_crossing_time(rig):
    def make_job():
        return NewlyPopularTitles(
            rig.feed, rig.output, rig.books, rig.ratings, min_ratings=3
        )

    first_batch = [
        make_event(1, 1, RARE, 5, 10),
        make_event(2, None, RARE, 5, 30),
        make_event(3, 1, BETA, 0, 30),
    ]
    second_batch = [
        make_event(4, 1, RARE, 5, 20),
        make_event(5, 1, BETA, 5, 50),
        make_event(6, 1, "0000000001", 5),
    ]
    result_df = rig.run_with_a_crash(
        make_job, {"feed": first_batch}, {"feed": second_batch}
    )
    assert_rows(result_df, [("Rare", 1, at(20)), ("Beta", 2, at(50))])
    assert_rows(
        make_job().announcements.read("titles"),
        [("Rare", 1, at(30)), ("Beta", 2, at(50))],
    )


def test_restarted_job_reuses_original_model(rig):
    models = [TitleModel.fit(rig.books, rig.ratings, 2)]
    first_batch = [(1, "Alpha", None, at(0)), (2, None, None, at(0))]
    result_df = rig.run_with_a_crash(
        lambda: RequestAnswers(rig.requests, rig.output, models.pop, k=2),
        {"requests": first_batch},
        {"requests": [*first_batch, (3, "Epsilon", None, at(1))]},
    )
    matched, unmatched, after_restart = collect_rows(result_df)
    assert (matched, after_restart) == (
        (1, False, ["Beta", "Delta"], []),
        (3, False, ["Alpha", "Beta"], []),
    )
    assert unmatched[:3] == (2, True, []) and len(unmatched[3]) == 2


def test_late_request_is_counted_in_its_event_time_window(rig):
    first_batch = [(1, "Alpha", None, at(0)), (2, None, None, at(60_000))]
    result_df = rig.run_with_a_crash(
        lambda: MissRate(
            rig.requests, rig.output, make_df(rig.spark, "title string", [("Alpha",)])
        ),
        {"requests": first_batch},
        {"requests": [*first_batch, (3, "alpha", None, at(59))]},
    )
    assert_rows(result_df, [(at(0), 2, 1, 0.5), (at(60_000), 1, 1, 1.0)])


def test_late_request_merges_two_sessions(rig):
    first_batch = [
        (1, "A", 1, at(0)),
        (2, "B", 1, at(60)),
        (3, "A", 1, at(91)),
        (4, "A", 2, at(30)),
        (5, "A", None, at(0)),
    ]
    second_batch = [first_batch[0], (6, "A", 1, at(30)), (7, None, 1, at(30))]
    result_df = rig.run_with_a_crash(
        lambda: UserSessions(rig.requests, rig.output, compact_after=1),
        {"requests": first_batch},
        {"requests": second_batch},
    )
    expected = [(1, at(0), at(60), 4, 2), (1, at(91), at(91), 1, 1)]
    assert_rows(result_df, [*expected, (2, at(30), at(30), 1, 1)])

    rig.deliver(3, requests=[(8, "B", 2, at(0))])
    assert (
        cli.main(
            ["stream-visits", "--requests", rig.requests.path, "--output", rig.output],
            rig.spark,
        )
        == 0
    )
    assert_rows(
        UserSessions(rig.requests, rig.output).result(),
        [*expected, (2, at(0), at(30), 2, 2)],
    )


def test_stream_commands_are_wired_to_their_inputs(rig, monkeypatch):
    rig.deliver(1, feed=[make_event(1, 1, BETA, 5)], requests=[(1, "Alpha", 1, at(0))])
    TitleModel.fit(rig.books, rig.ratings, 2).save(str(rig.folder / "model"))
    for schema, rows in (
        (BOOKS, BOOK_ROWS),
        (READERS, READER_ROWS),
        (RATINGS, RATING_ROWS),
    ):
        write_table(rig.folder / schema.name, schema, rows)
    commands = {
        "stream-ingest feed books readers": RatingIngest,
        "stream-title-stats feed books readers": TitleStats,
        "stream-band-leaders feed books readers": BandLeaders,
        "stream-daily-top feed books": DailyTopTitles,
        "stream-newly-popular feed books ratings": NewlyPopularTitles,
        "stream-answers requests model": RequestAnswers,
        "stream-miss-rate requests model": MissRate,
        "stream-conversions requests feed books model": Conversions,
    }
    start_calls = []

    def stub_start(job, every):
        start_calls.append((type(job), job.stream().isStreaming, every))
        return SimpleNamespace(awaitTermination=lambda: None)

    monkeypatch.setattr(StreamJob, "start", stub_start)
    for command, *inputs in map(str.split, commands):
        options = [f"--{name}={rig.folder / name}" for name in inputs]
        assert (
            cli.main(
                [command, *options, "--every=1 minute", f"--output={rig.output}"],
                rig.spark,
            )
            == 0
        )
    assert start_calls == [
        (job_class, True, "1 minute") for job_class in commands.values()
    ]


def test_conversion_is_matched_regardless_of_arrival_order(rig):
    neighbour_rows = [("Alpha", 1, "Beta"), ("Alpha", 2, "Gamma")]
    neighbours_df = make_df(
        rig.spark, "query_title string, rank int, title string", neighbour_rows
    )
    requests = [(1, "Alpha", 1, at(0)), (2, "Alpha", 2, at(0))]
    events = [
        make_event(1, 2, BETA, None, 5),
        make_event(2, 1, BETA, 5, 0),
        make_event(3, 1, RARE, 5, 5),
    ]
    later_events = [
        *events,
        make_event(4, 1, GAMMA, 5, 24 * 60),
        make_event(5, 1, GAMMA, 5, 24 * 60 + 1),
    ]
    result_df = rig.run_with_a_crash(
        lambda: Conversions(
            rig.requests, rig.feed, rig.output, rig.books, neighbours_df
        ),
        {"requests": requests[:1], "feed": events},
        {"requests": requests, "feed": later_events},
    )
    assert_rows(result_df, [(1, 4, 1, 2), (2, 1, 2, 1)])
