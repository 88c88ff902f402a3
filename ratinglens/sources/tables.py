"""Read input tables from Parquet, the session catalog or CSV files with headers, resolving columns by name."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.functions.csv_fields import parse_leniently
from ratinglens.operators.ranking import number_rows
from ratinglens.sources import filesystem
from ratinglens.sources.csv_lines import (
    RECORD_COLUMNS,
    CsvLines,
    accepted,
    get_rejected_records,
)
from ratinglens.sources.raw_files import read_lines
from ratinglens.sources.schemas import (
    BOOK_UPDATES,
    BOOKS,
    DETAIL_COLUMNS,
    EDITION_COLUMNS,
    RATING_FEED,
    RATINGS,
    RAW_LINES,
    READERS,
    TITLE_REQUESTS,
    Field,
    TableSchema,
    MissingColumnError,
)
from ratinglens.sources.scratch import materialize

log = logging.getLogger(__name__)

# A DataFrame, a path, or a location prefixed with its source type, such as "table:shop.books" or "csv:/in/books".
Source = DataFrame | str

_KINDS = ("parquet", "table", "csv")
_PARQUET_SIGNATURE = b"PAR1"


class InputReader:
    """Reads a job's inputs and collects malformed CSV records for quarantine."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._damaged: list[DataFrame] = []

    def read(
        self, source: Source, schema: TableSchema, required_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read an input and conform it to the schema's column names and types.

        Raises :class:`MissingColumnError` if a column required by the schema or ``required_columns`` is missing.
        If a book catalogue has no ``book_seq``, it is generated from line order for CSV, or ISBN order otherwise.
        """
        if isinstance(source, DataFrame):
            return _conform_to_schema(source, schema, "given", required_columns)
        source_type, location = _resolve_source(self._spark, source)
        if source_type == "csv":
            df = self._sound_rows(
                _read_csv_records(self._spark, location, schema, required_columns),
                schema,
                location,
            )
        else:
            df = (
                self._spark.table(location)
                if source_type == "table"
                else self._spark.read.parquet(location)
            )
        return _conform_to_schema(df, schema, location, required_columns)

    @property
    def leftovers(self) -> dict[str, DataFrame]:
        """Side outputs to write with the job's output: ``quarantine``, if any record was malformed."""
        return (
            {"quarantine": reduce(DataFrame.union, self._damaged)}
            if self._damaged
            else {}
        )

    def _sound_rows(
        self, records: DataFrame, schema: TableSchema, path: str
    ) -> DataFrame:
        if n_rejected := get_rejected_records(records).count():
            log.warning("Set aside %d damaged lines of %s.", n_rejected, path)
            self._damaged.append(
                get_rejected_records(records).select(
                    F.lit(schema.name).alias("table_name"), "*"
                )
            )
        position_columns = ["file_name", "line_no"]
        return _with_book_seq(accepted(records), schema, position_columns).drop(
            *position_columns
        )


def read_table(
    spark: SparkSession,
    source: Source,
    schema: TableSchema,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read an input with :meth:`InputReader.read`, dropping malformed records with a warning."""
    return InputReader(spark).read(source, schema, required_columns)


def with_csv_headers(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's CSV columns, aliased to their header names."""
    return df.select(
        *(F.col(field.name).alias(field.header) for field in schema.csv_fields)
    )


class Tables:
    """The input tables in a folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @cached_property
    def books(self) -> DataFrame:
        """The book catalogue, one row per entry."""
        return self._read(BOOKS.name, BOOKS, DETAIL_COLUMNS)

    @cached_property
    def readers(self) -> DataFrame:
        """The registered users."""
        return self._read(READERS.name, READERS)

    @cached_property
    def ratings(self) -> DataFrame:
        """The historical ratings."""
        return self._read(RATINGS.name, RATINGS)

    @cached_property
    def rating_feed(self) -> DataFrame:
        """The event log of new ratings."""
        return self._read(RATING_FEED.name, RATING_FEED)

    @cached_property
    def title_requests(self) -> DataFrame:
        """The recommendation request log."""
        return self._read(TITLE_REQUESTS.name, TITLE_REQUESTS)

    @cached_property
    def book_updates(self) -> DataFrame:
        """The catalogue change log."""
        return self._read(BOOK_UPDATES.name, BOOK_UPDATES)

    def raw_lines(self, schema: TableSchema) -> DataFrame:
        """Return the raw lines of a table's source CSV files."""
        return self._read(f"{schema.name}_csv", RAW_LINES)

    def _read(
        self, name: str, schema: TableSchema, required_columns: Sequence[str] = ()
    ) -> DataFrame:
        return read_table(
            self._spark,
            f"parquet:{self._folder}/{name}.parquet",
            schema,
            required_columns,
        )


def _resolve_source(spark: SparkSession, source: str) -> tuple[str, str]:
    source_type, _, location = source.partition(":")
    if source_type in _KINDS:
        return source_type, location
    files = spark.read.text(source, recursiveFileLookup=True).inputFiles()
    if not files:
        raise FileNotFoundError(f"{source} holds no files.")
    return (
        "parquet"
        if filesystem.starts_with(spark, unquote(files[0]), _PARQUET_SIGNATURE)
        else "csv"
    ), source


def _conform_to_schema(
    df: DataFrame, schema: TableSchema, source: str, required_columns: Sequence[str]
) -> DataFrame:
    schema.check(df.columns, source, required_columns)
    renames = {
        field.header: field.name
        for field in schema.csv_fields
        if field.name not in df.columns
    }
    df = df.withColumnsRenamed(renames) if renames else df
    dtypes = dict(df.dtypes)
    for field in schema.fields:
        column = F.col(field.name)
        data_type = dtypes.get(field.name, field.data_type)
        if data_type != field.data_type:
            cast = (
                parse_leniently(column, field.data_type)
                if data_type == "string"
                else column.try_cast(field.data_type)
            )
            df = df.withColumn(field.name, cast)
    return _with_book_seq(
        df, schema, [name for name in EDITION_COLUMNS if name in dtypes]
    )


def _with_book_seq(
    df: DataFrame, schema: TableSchema, order_by: Sequence[str]
) -> DataFrame:
    if schema is not BOOKS or "book_seq" in df.columns:
        return df
    numbered = number_rows(df, order_by, "book_seq", start=1).rows
    return numbered.select("book_seq", *(f"`{name}`" for name in df.columns))


def _read_csv_records(
    spark: SparkSession, path: str, schema: TableSchema, required_columns: Sequence[str]
) -> DataFrame:
    """Parse CSV files whose headers may differ, and materialize both valid and malformed records."""
    csv_lines = CsvLines(read_lines(spark, path), multiline=True, backslash=None)
    fields = _map_headers_to_fields(csv_lines.column_names(), schema)
    schema.check([field.header for field in fields], path, required_columns)
    required_headers = [
        field.header
        for field in fields
        if field.name in (*schema.essential, *required_columns)
    ]
    missing_headers = F.array_except(F.lit(required_headers), "columns")
    if (
        invalid_file := csv_lines.headers.filter(F.size(missing_headers) > 0)
        .select("file_name", missing_headers[0])
        .first()
    ):
        raise MissingColumnError(
            f"The file {invalid_file[0]} in {path} has no column {invalid_file[1]}."
        )
    return materialize(csv_lines.parse(fields, parse_leniently))


def _map_headers_to_fields(headers: Sequence[str], schema: TableSchema) -> list[Field]:
    """Match headers to schema fields by column name or CSV header. Unknown headers become string fields."""
    schema_fields = {
        name: field for field in schema.fields for name in (field.name, field.header)
    }
    fields = {}
    for header in headers:
        field = replace(
            schema_fields.get(header, Field(header, "string")), header=header
        )
        if header and header not in RECORD_COLUMNS:
            fields.setdefault(field.name.lower(), field)
    return list(fields.values())
