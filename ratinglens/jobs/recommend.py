"""Jobs that build the recommender model and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS, NEIGHBOURS, SEED
from ratinglens.functions.responses import format_recommendation_line
from ratinglens.jobs.report import log_rows
from ratinglens.models.recommender import Recommender, deduplicate_requests
from ratinglens.models.titles import TitleModel
from ratinglens.operators.popularity import summarise_counts
from ratinglens.operators.tallies import aggregate_positive_ratings
from ratinglens.sources.json_records import publish_json
from ratinglens.sources.schemas import BOOKS, DETAIL_COLUMNS, RATINGS, TITLE_REQUESTS
from ratinglens.sources.scratch import materialize, scratch_scope
from ratinglens.sources.store import Store
from ratinglens.sources.tables import InputReader, Source, read_table


@scratch_scope()
def build_model(
    spark: SparkSession,
    books: Source,
    ratings: Source,
    output: str,
    min_ratings: int = MIN_RATINGS,
) -> TitleModel:
    """Build the model, save it to ``output``, and return the saved copy."""
    inputs = InputReader(spark)
    model = TitleModel.fit(
        inputs.read(books, BOOKS, DETAIL_COLUMNS),
        inputs.read(ratings, RATINGS),
        min_ratings,
    )
    return model.save(output, **inputs.leftovers)


@scratch_scope()
def publish_neighbours(
    spark: SparkSession, model: TitleModel, output: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Write the nearest neighbours of each title in the model to the ``neighbours`` table in ``output``."""
    return Store(spark, output).publish("neighbours", model.neighbours(k))


@scratch_scope()
def answer_requests(
    spark: SparkSession,
    model: TitleModel,
    requests: Source,
    output: str,
    k: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Write one JSON record per request to ``responses`` in ``output``, then read back and return the records."""
    unique_requests = deduplicate_requests(read_table(spark, requests, TITLE_REQUESTS))
    responses = Recommender.of(model, k, seed).responses(unique_requests, parsed=True)
    return publish_json(Store(spark, output), "responses", responses)


@scratch_scope()
def recommend_random_title(
    spark: SparkSession,
    books: Source,
    ratings: Source,
    output: str,
    min_ratings: int = MIN_RATINGS,
    k: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Build the model, sample a random title, and write its neighbours as lines of text.

    The result is written to ``output`` as both the text file ``lines`` and the table ``list``. The tables
    ``sizes`` (input row counts and the matrix's title, reader and cell counts) and ``ratings_per_title``
    are also written and logged.
    """
    inputs = InputReader(spark)
    books = inputs.read(books, BOOKS)
    ratings = inputs.read(ratings, RATINGS)
    totals = materialize(aggregate_positive_ratings(books, ratings))
    model = TitleModel.fit(books, ratings, min_ratings, totals)
    sizes = model.space.cells.agg(
        F.lit(books.count()).cast("bigint").alias("n_books"),
        F.lit(ratings.count()).cast("bigint").alias("n_ratings"),
        F.lit(model.space.size).cast("bigint").alias("matrix_titles"),
        F.count_distinct("feature").alias("matrix_readers"),
        F.count("*").alias("matrix_cells"),
    )
    with Store(spark, output).snapshot() as commit:
        commit.write_all(**inputs.leftovers)
        log_rows("Sizes", commit.write("sizes", sizes))
        log_rows(
            "Ratings per title",
            commit.write("ratings_per_title", summarise_counts(totals)),
        )
        lines = commit.write(
            "list", format_recommendations(model, model.random_title(seed), k)
        )
        lines.orderBy("rank").limit(k + 1).select("line").write.text(
            commit.path("lines")
        )
    return lines


def format_recommendations(
    model: TitleModel, queries: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return ``query_title, rank, title, distance, line`` for each query's heading (rank 0) and neighbours."""
    headings = queries.select(
        F.col("title").alias("query_title"),
        F.lit(0).alias("rank"),
        "title",
        F.lit(0.0).alias("distance"),
    )
    df = headings.unionByName(model.neighbours(k, queries))
    return df.withColumn(
        "line",
        format_recommendation_line(F.col("rank"), F.col("title"), F.col("distance")),
    )
