"""Job that runs the full exploratory analysis of the ratings."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import FOCUS_TITLE
from ratinglens.functions.ages import BROAD_BANDS
from ratinglens.operators import analytics, quality
from ratinglens.operators.ranking import top_rows
from ratinglens.operators.tallies import sum_totals, mean_rating
from ratinglens.sources.schemas import BOOKS, RATINGS, READERS
from ratinglens.sources.scratch import materialize, scratch_scope
from ratinglens.sources.store import Store
from ratinglens.sources.tables import InputReader, Source

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("section", "position", "age_band", "title", "n", "mean_rating")


@scratch_scope()
def exploratory_report(
    spark: SparkSession,
    books: Source,
    readers: Source,
    ratings: Source,
    output: str,
    title: str = FOCUS_TITLE,
) -> DataFrame:
    """Publish the report to ``output`` and return the union of its sections with :data:`REPORT_COLUMNS`.

    Each section is a separate table: ``ages``, ``top_mean``, ``best``, ``most_rated``, ``band_top``
    and ``spot_check`` (statistics for ``title``). Two more tables describe the inputs and are also
    logged: ``profile`` (schemas, sizes and missing values) and ``preview`` (the first catalogue rows).
    """
    inputs = InputReader(spark)
    books, readers, ratings = (
        inputs.read(books, BOOKS),
        inputs.read(readers, READERS),
        inputs.read(ratings, RATINGS),
    )

    with Store(spark, output).snapshot() as commit:
        commit.write_all(**inputs.leftovers)
        profile = quality.profile(
            {"books": books, "readers": readers, "ratings": ratings}
        )
        log_rows("Column", commit.write("profile", profile))
        log_rows(
            "Catalogue row", commit.write("preview", quality.preview(books, "book_seq"))
        )
        sections = [
            commit.write(name, df).withColumn("section", F.lit(name))
            for name, df in _build_report_sections(
                books, readers, ratings, title
            ).items()
        ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sections
    ).select(*REPORT_COLUMNS)


def _build_report_sections(
    books: DataFrame, readers: DataFrame, ratings: DataFrame, title: str
) -> dict[str, DataFrame]:
    # Materialize the aggregated three-way join once, since four sections reuse it.
    band_totals = materialize(
        analytics.aggregate_by_band_and_title(books, readers, ratings)
    )
    stats = sum_totals(band_totals, "title").select("title", "n_ratings", mean_rating())
    spot_check = analytics.grand_total(band_totals.filter(F.col("title") == title))
    sections = {
        "ages": analytics.age_distribution(readers),
        "top_mean": analytics.top_mean_titles(
            analytics.mean_ratings_by_title(books, ratings)
        ),
        "best": analytics.best_titles(stats),
        "most_rated": analytics.most_rated_titles(stats),
        "band_top": top_rows(
            analytics.band_leaders(band_totals).drop("rank"),
            ["age_band"],
            len(BROAD_BANDS) + 1,
        ),
        "spot_check": spot_check.select(
            F.lit(1).alias("rank"), F.lit(title).alias("title"), "*"
        ),
    }
    column_mapping = {"rank": "position", "n_ratings": "n", "n_readers": "n"}
    return {
        name: df.withColumnsRenamed(column_mapping) for name, df in sections.items()
    }


def log_rows(label: str, df: DataFrame) -> None:
    """Collect and log each row. Intended for small DataFrames only."""
    if log.isEnabledFor(logging.INFO):
        for row in df.collect():
            log.info(
                "%s: %s",
                label,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
