"""Ingestion queries for raw CSV files, which are supplied as tables with one row per line."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.jobs import ingest
from ratinglens.sources.csv_lines import CsvLines
from ratinglens.sources.raw_files import write_files
from ratinglens.sources.schemas import BOOKS, CSV_SCHEMAS, RATINGS, READERS, TableSchema
from ratinglens.sources.scratch import new_scratch_path, scratch_folder
from ratinglens.sources.tables import Tables


def _stage_csv_files(spark: SparkSession, data_dir: str, layout: TableSchema) -> str:
    """Write a table's raw lines to text files in a staging directory and return its path."""
    staging_dir = f"{scratch_folder(spark).path}/{layout.name}"
    write_files(Tables(spark, data_dir).raw_lines(layout), staging_dir)
    return staging_dir


def _load_table(
    spark: SparkSession, data_dir: str, layout: TableSchema, output: str | None
) -> DataFrame:
    table = ingest.LoadedTable(
        spark, output or new_scratch_path(spark, f"loaded-{layout.name}"), layout
    )
    return table.load(_stage_csv_files(spark, data_dir, layout)).rows()


def _read_raw_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"{layout.name}_csv": Tables(spark, data_dir).raw_lines(layout)
        for layout in CSV_SCHEMAS
    }


def load_books_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load catalogue CSV files with varying schemas into one typed table."""
    return _load_table(spark, data_dir, BOOKS, output).select(
        "file_name",
        "line_no",
        "isbn",
        "title",
        "author",
        "year_raw",
        "year",
        "publisher",
        "image_url_l",
    )


def load_readers_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load reader CSV files with varying schemas into one typed table."""
    return _load_table(spark, data_dir, READERS, output)


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating CSV files with varying schemas into one typed table."""
    return _load_table(spark, data_dir, RATINGS, output)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their rejection reasons."""
    output = output or new_scratch_path(spark, "quarantine")
    return ingest.quarantine_damaged_lines(
        spark, _read_raw_lines(spark, data_dir), output
    )


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    inferred_schemas = (
        CsvLines(lines).infer_types().select(F.lit(table_name).alias("table_name"), "*")
        for table_name, lines in _read_raw_lines(spark, data_dir).items()
    )
    return reduce(DataFrame.union, inferred_schemas)


def csv_to_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish a neighbour table from raw catalogue and rating files in one restartable run."""
    books_dir, ratings_dir = (
        _stage_csv_files(spark, data_dir, layout) for layout in (BOOKS, RATINGS)
    )
    return ingest.csv_to_neighbours(
        spark,
        books_dir,
        ratings_dir,
        output or new_scratch_path(spark, "csv-neighbours"),
    )
