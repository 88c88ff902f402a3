"""Rating analytics and title-to-title recommendation on Spark.

An input is a path to Parquet files or CSV files with a header, or a location prefixed with its type:
table:NAME, parquet:PATH or csv:PATH. An output is a shared directory, in which every run adds a
numbered version that becomes visible only when it is complete.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratinglens import defaults
from ratinglens.jobs import ingest, recommend, report, upkeep
from ratinglens.models import recommender
from ratinglens.models.predictions import RatingModel
from ratinglens.models.titles import TitleModel
from ratinglens.plans.registry import QUERIES
from ratinglens.session import get_session
from ratinglens.sources import schemas
from ratinglens.sources.logs import Inbox
from ratinglens.sources.store import Store
from ratinglens.sources.tables import read_table
from ratinglens.streaming import ratings as rating_streams
from ratinglens.streaming import requests as request_streams
from ratinglens.streaming.job import StreamJob

log = logging.getLogger("ratinglens")

Handler = Callable[[SparkSession, Namespace], StreamJob | None]

_INPUT_SCHEMAS = {
    "books": schemas.BOOKS,
    "readers": schemas.READERS,
    "ratings": schemas.RATINGS,
    "requests": schemas.TITLE_REQUESTS,
    "feed": schemas.RATING_FEED,
    "updates": schemas.BOOK_UPDATES,
}

# An option without a default is required.
_OPTIONS = {
    "books": {"help": "the catalogue"},
    "readers": {"help": "the registered users"},
    "ratings": {"help": "the stored ratings"},
    "requests": {
        "help": "requests for recommendations; for a stream, the folder where they arrive"
    },
    "feed": {"help": "newer ratings; for a stream, the folder where they arrive"},
    "updates": {"help": "changes to the catalogue"},
    "model": {"help": "a folder written by build-model"},
    "delivery": {"help": "a folder of raw CSV files"},
    "table": {
        "help": "what the files hold",
        "choices": [schema.name for schema in schemas.CSV_SCHEMAS],
    },
    "batch": {
        "help": "a label for these changes; a label that was applied before is skipped"
    },
    "data": {"help": "a folder with the input tables as <name>.parquet"},
    "name": {
        "help": "the query; list-queries shows them all",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "output": {"help": "the folder to write to"},
    "title": {"help": "the title to spot-check", "default": defaults.FOCUS_TITLE},
    "min-ratings": {
        "help": "positive ratings that a model title needs",
        "type": int,
        "default": defaults.MIN_RATINGS,
    },
    "neighbours": {
        "help": "the length of a list",
        "type": int,
        "default": defaults.NEIGHBOURS,
    },
    "seed": {"help": "the seed of random draws", "type": int, "default": defaults.SEED},
    "compact": {
        "help": "also fold all batches into one plain table",
        "action": "store_true",
        "default": False,
    },
    "every": {
        "help": "keep running at an interval such as '1 minute', instead of catching up",
        "default": None,
    },
}

_COMMANDS: dict[Handler, tuple[str, ...]] = {}


def _register_command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with the given options and ``--output``."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = (*options, "output")
        return handler

    return register


def _read_input(
    spark: SparkSession,
    args: Namespace,
    name: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    return read_table(
        spark, getattr(args, name), _INPUT_SCHEMAS[name], required_columns
    )


def _create_inbox(spark: SparkSession, args: Namespace, name: str) -> Inbox:
    return Inbox(spark, getattr(args, name), _INPUT_SCHEMAS[name])


@_register_command("books", "readers", "ratings", "title")
def analyse(spark: SparkSession, args: Namespace) -> None:
    """Profile the inputs and write reader ages, leaderboards and a spot check."""
    sections = report.exploratory_report(
        spark, args.books, args.readers, args.ratings, args.output, args.title
    )
    sections.orderBy("section", "position").show(100, truncate=60)


@_register_command("books", "ratings", "min-ratings")
def build_model(spark: SparkSession, args: Namespace) -> None:
    """Build and save the recommender's model."""
    model = recommend.build_model(
        spark, args.books, args.ratings, args.output, args.min_ratings
    )
    log.info("The model has %d titles.", model.space.size)


@_register_command("model", "neighbours")
def similar_titles(spark: SparkSession, args: Namespace) -> None:
    """Write the most similar titles for each title in the model."""
    recommend.publish_neighbours(
        spark, TitleModel.load(spark, args.model), args.output, args.neighbours
    )


@_register_command("model", "requests", "neighbours")
def recommend_titles(spark: SparkSession, args: Namespace) -> None:
    """Write one row per neighbour for each request whose title is in the model."""
    df = recommender.recommend(
        TitleModel.load(spark, args.model),
        _read_input(spark, args, "requests"),
        args.neighbours,
    )
    Store(spark, args.output).publish("recommendations", df)


@_register_command("model", "requests", "neighbours", "seed")
def answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Write a JSON response for every request, with a fallback for unknown titles."""
    model = TitleModel.load(spark, args.model)
    recommend.answer_requests(
        spark, model, args.requests, args.output, args.neighbours, args.seed
    )


@_register_command("books", "ratings", "min-ratings", "neighbours", "seed")
def try_random_title(spark: SparkSession, args: Namespace) -> None:
    """Build the model, sample a random title and print its neighbours."""
    lines = recommend.recommend_random_title(
        spark,
        args.books,
        args.ratings,
        args.output,
        args.min_ratings,
        args.neighbours,
        args.seed,
    )
    for row in lines.orderBy("rank").take(args.neighbours + 1):
        print(row["line"])


@_register_command("ratings")
def fit_scores(spark: SparkSession, args: Namespace) -> None:
    """Tune the rating model's size and regularization by cross-validation, then fit and save it."""
    RatingModel.tuned(_read_input(spark, args, "ratings")).save(args.output)


@_register_command("delivery")
def check_csv(spark: SparkSession, args: Namespace) -> None:
    """Report malformed CSV lines and infer each file's column types, without loading the files."""
    log.info(
        "%d lines are damaged.",
        ingest.check_delivery(spark, args.delivery, args.output).count(),
    )


@_register_command("table", "delivery")
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV files into a typed table and quarantine malformed lines."""
    table = ingest.LoadedTable(spark, args.output, _INPUT_SCHEMAS[args.table]).load(
        args.delivery
    )
    log.info(
        "The table has %d rows and its quarantine %d lines.",
        table.rows().count(),
        table.quarantine().count(),
    )


@_register_command("books", "ratings", "min-ratings", "neighbours")
def csv_to_neighbours(spark: SparkSession, args: Namespace) -> None:
    """Load raw catalogue and rating files and publish the neighbour table; reruns skip loaded files."""
    ingest.csv_to_neighbours(
        spark, args.books, args.ratings, args.output, args.min_ratings, args.neighbours
    )


@_register_command("books", "updates", "batch", "compact")
def merge_books(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of changes into the current catalogue, initialized from --books on the first run."""
    catalogue = upkeep.Catalogue(spark, args.output)
    catalogue.start_from(_read_input(spark, args, "books", schemas.EDITION_COLUMNS))
    catalogue.merge(args.batch, _read_input(spark, args, "updates"))
    if args.compact:
        catalogue.table.compact()


@_register_command("ratings", "feed", "batch", "compact")
def merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of events into the current ratings, initialized from --ratings on the first run."""
    current_ratings = upkeep.CurrentRatings(spark, args.output)
    current_ratings.start_from(_read_input(spark, args, "ratings"))
    current_ratings.merge(args.batch, _read_input(spark, args, "feed"))
    if args.compact:
        current_ratings.table.compact()


@_register_command("books", "ratings", "feed", "batch", "min-ratings")
def refresh_model(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of events to a model and publish it in OUTPUT/model; only the first run scans --ratings."""
    model = upkeep.RefreshableModel(spark, args.output)
    model.start_from(
        _read_input(spark, args, "books", schemas.DETAIL_COLUMNS),
        _read_input(spark, args, "ratings"),
    )
    model.merge(args.batch, _read_input(spark, args, "feed"))
    log.info(
        "The feed has lifted %d titles into the model.",
        model.publish(args.min_ratings).filter("is_new").count(),
    )


@_register_command("feed", "books", "readers", "every")
def stream_ingest(spark: SparkSession, args: Namespace) -> StreamJob:
    """Append valid incoming ratings to a table exactly once, and quarantine the rest."""
    static_dfs = _read_input(spark, args, "books"), _read_input(spark, args, "readers")
    return rating_streams.RatingIngest(
        _create_inbox(spark, args, "feed"), args.output, *static_dfs
    )


@_register_command("feed", "books", "readers", "every")
def stream_title_stats(spark: SparkSession, args: Namespace) -> StreamJob:
    """Keep every title's rating count and mean up to date."""
    static_dfs = _read_input(spark, args, "books"), _read_input(spark, args, "readers")
    return rating_streams.TitleStats(
        _create_inbox(spark, args, "feed"), args.output, *static_dfs
    )


@_register_command("feed", "books", "readers", "every")
def stream_band_leaders(spark: SparkSession, args: Namespace) -> StreamJob:
    """Keep the most rated title of each age band up to date."""
    static_dfs = _read_input(spark, args, "books"), _read_input(spark, args, "readers")
    return rating_streams.BandLeaders(
        _create_inbox(spark, args, "feed"), args.output, *static_dfs
    )


@_register_command("feed", "books", "every")
def stream_daily_top(spark: SparkSession, args: Namespace) -> StreamJob:
    """Keep each day's ten most rated titles up to date."""
    return rating_streams.DailyTopTitles(
        _create_inbox(spark, args, "feed"),
        args.output,
        _read_input(spark, args, "books"),
    )


@_register_command("feed", "books", "ratings", "min-ratings", "every")
def stream_newly_popular(spark: SparkSession, args: Namespace) -> StreamJob:
    """Emit each title that reaches the popularity threshold as new ratings arrive."""
    static_dfs = _read_input(spark, args, "books"), _read_input(spark, args, "ratings")
    return rating_streams.NewlyPopularTitles(
        _create_inbox(spark, args, "feed"), args.output, *static_dfs, args.min_ratings
    )


@_register_command("requests", "model", "neighbours", "seed", "every")
def stream_answers(spark: SparkSession, args: Namespace) -> StreamJob:
    """Respond to recommendation requests as they arrive."""
    return request_streams.RequestAnswers(
        _create_inbox(spark, args, "requests"),
        args.output,
        lambda: TitleModel.load(spark, args.model),
        args.neighbours,
        args.seed,
    )


@_register_command("requests", "model", "every")
def stream_miss_rate(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track the hourly fraction of requests for unknown titles."""
    titles = TitleModel.load(spark, args.model).titles
    return request_streams.MissRate(
        _create_inbox(spark, args, "requests"), args.output, titles
    )


@_register_command("requests", "every")
def stream_visits(spark: SparkSession, args: Namespace) -> StreamJob:
    """Group each signed-in user's requests into sessions."""
    return request_streams.UserSessions(
        _create_inbox(spark, args, "requests"), args.output
    )


@_register_command("requests", "feed", "books", "model", "neighbours", "every")
def stream_conversions(spark: SparkSession, args: Namespace) -> StreamJob:
    """Find recommended titles that the same user rated within a day."""
    inboxes = _create_inbox(spark, args, "requests"), _create_inbox(spark, args, "feed")
    neighbours = TitleModel.load(spark, args.model).neighbours(args.neighbours)
    return request_streams.Conversions(
        *inboxes, args.output, _read_input(spark, args, "books"), neighbours
    )


@_register_command("name", "data")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, write its result and show the first rows."""
    Store(spark, args.output).publish(
        args.name, QUERIES[args.name](spark, args.data)
    ).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratinglens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(handler=None)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.handler is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or get_session()
    try:
        stream = args.handler(spark, args)
        if stream is not None:
            stream.start(args.every).awaitTermination()
    except (schemas.MissingColumnError, FileNotFoundError, FileExistsError) as exc:
        log.error("%s", exc)
        return 1
    store = Store(spark, args.output)
    log.info(
        "The output is in %s.",
        ", ".join(map(store.folder, store.current())) or args.output,
    )
    return 0
