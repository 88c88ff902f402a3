"""Jobs that ingest raw CSV files into typed tables."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import MIN_RATINGS, NEIGHBOURS, SEED
from ratinglens.functions.catalogue import publication_year
from ratinglens.functions.draws import draw
from ratinglens.jobs.recommend import publish_neighbours
from ratinglens.models.titles import TitleModel
from ratinglens.sources.csv_lines import CsvLines, accepted, get_rejected_records
from ratinglens.sources.raw_files import list_files, read_lines
from ratinglens.sources.schemas import BOOKS, NUMERIC_FIELDS, RATINGS, TableSchema
from ratinglens.sources.scratch import scratch_scope
from ratinglens.sources.store import Store
from ratinglens.sources.tables import read_table

MAX_FILES_PER_BATCH = 10_000


class LoadedTable:
    """A table loaded incrementally from CSV files, stored in one directory along with its rejected lines."""

    def __init__(self, spark: SparkSession, path: str, schema: TableSchema):
        self._spark = spark
        self._store = Store(spark, path)
        self._layout = schema

    @scratch_scope()
    def load(
        self, delivery: str, files_at_once: int = MAX_FILES_PER_BATCH
    ) -> "LoadedTable":
        """Load new files under ``delivery`` in batches of about ``files_at_once``.

        A file's rows, malformed lines and name are committed atomically, so an interrupted run loads only
        whole files and reruns are idempotent. Files are identified by their path relative to ``delivery``.
        Raises :class:`FileExistsError` if a previously loaded file reappears with a different size.
        """
        is_initial_load = not self._store.current()
        files = list_files(self._spark, delivery)
        if not is_initial_load:
            loaded = self._store.read("files").select(
                "file_name", F.col("n_bytes").alias("n_loaded_bytes")
            )
            if (
                changed := _sum_bytes_by_file(files)
                .join(loaded, "file_name")
                .filter("n_bytes != n_loaded_bytes")
                .first()
            ):
                raise FileExistsError(
                    f"Another file named {changed['file_name']} was loaded before."
                )
            files = files.join(loaded, "file_name", "left_anti")
        n_batches = max(math.ceil(files.count() / files_at_once), int(is_initial_load))
        for batch_index in range(n_batches):
            self._load_group(
                delivery,
                files.filter(draw(n_batches, SEED, "file_name") == batch_index),
            )
        return self

    def rows(self) -> DataFrame:
        """Return the loaded rows, each with its ``file_name`` and ``line_no``."""
        return accepted(self._store.read("records"))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines as ``file_name, line_no, reason, line_text``."""
        return get_rejected_records(self._store.read("records"))

    def _load_group(self, delivery: str, files: DataFrame) -> None:
        lines = CsvLines(
            read_lines(
                self._spark,
                delivery,
                [path for (path,) in files.select("path").collect()],
            )
        )
        with self._store.batch(len(self._store.current()) + 1) as commit:
            commit.write(
                "records", self._with_year(lines.parse(self._layout.csv_fields))
            )
            commit.write(
                "files",
                lines.headers.select("file_name", "columns").join(
                    _sum_bytes_by_file(files), "file_name"
                ),
            )

    def _with_year(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("year", publication_year(F.col("year_raw")))
            if "year_raw" in df.columns
            else df
        )


def _sum_bytes_by_file(files: DataFrame) -> DataFrame:
    return files.groupBy("file_name").agg(F.sum("n_bytes").alias("n_bytes"))


@scratch_scope()
def quarantine_damaged_lines(
    spark: SparkSession, delivery: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Validate the raw lines of each named table and publish the malformed ones as ``quarantine``."""
    rejected_dfs = (
        get_rejected_records(CsvLines(lines).parse(NUMERIC_FIELDS)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, lines in delivery.items()
    )
    return Store(spark, output).publish(
        "quarantine", reduce(DataFrame.union, rejected_dfs)
    )


@scratch_scope()
def check_delivery(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Validate a directory of CSV files without loading it, and return the malformed lines.

    Writes two tables to ``output``: ``quarantine`` (those lines) and ``columns`` (each file's inferred types).
    """
    lines = CsvLines(read_lines(spark, delivery))
    with Store(spark, output).snapshot() as commit:
        commit.write("columns", lines.infer_types())
        return commit.write(
            "quarantine", get_rejected_records(lines.parse(NUMERIC_FIELDS))
        )


@scratch_scope()
def csv_to_neighbours(
    spark: SparkSession,
    books: str,
    ratings: str,
    output: str,
    min_ratings: int = MIN_RATINGS,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Load two CSV directories and publish ``books``, ``ratings`` and ``neighbours`` under ``output``.

    If the job is interrupted after loading, a rerun skips the loaded files and resumes at the neighbour search.
    """
    loaded_dfs = [
        read_table(
            spark,
            LoadedTable(spark, f"{output}/{schema.name}", schema)
            .load(input_dir)
            .rows(),
            schema,
        )
        for schema, input_dir in ((BOOKS, books), (RATINGS, ratings))
    ]
    return publish_neighbours(
        spark, TitleModel.fit(*loaded_dfs, min_ratings), f"{output}/neighbours", k
    )
