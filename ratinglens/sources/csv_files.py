"""Read and write well-formed CSV files that share the same header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.functions.csv_fields import missing_to_null, parse_leniently
from ratinglens.sources.csv_lines import RECORD_COLUMNS, CsvLines
from ratinglens.sources.raw_files import read_lines
from ratinglens.sources.schemas import Field, MissingColumnError


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    *,
    missing: tuple[str, ...] = ("",),
    escape: str = '"',
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, selecting ``columns`` by header name (all columns by default).

    Without ``types``, the schema is inferred, which requires a second scan and strips leading zeros
    from ISBNs. With ``types``, values that are listed in ``missing`` or cannot be parsed become null,
    and undeclared columns remain strings. Mismatched headers raise an error to avoid misaligned columns.

    ``multiline`` allows line breaks in quoted fields. Each file is still read in parallel, but types are
    not inferred, columns are resolved by name per file, and a malformed line raises an error.
    """
    if multiline:
        df = _read_multiline_records(spark, path, backslash=escape == "\\")
    else:
        df = spark.read.csv(
            path,
            header=True,
            inferSchema=types is None,
            enforceSchema=False,
            escape=escape,
        )
    columns = df.columns if columns is None else columns
    missing_columns = [
        name for name in (*columns, *(types or ())) if name not in df.columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{path} has no column {missing_columns[0]}; its columns are {', '.join(df.columns)}."
        )
    selected_columns = {name: df[f"`{name}`"] for name in columns}
    if types is not None:
        selected_columns = {
            name: parse_leniently(
                missing_to_null(column, missing), types.get(name, "string")
            )
            for name, column in selected_columns.items()
        }
    return df.select(*(column.alias(name) for name, column in selected_columns.items()))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, escaping quotes by doubling them and preserving surrounding whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_multiline_records(
    spark: SparkSession, path: str, backslash: bool
) -> DataFrame:
    csv_lines = CsvLines(read_lines(spark, path), multiline=True, backslash=backslash)
    records = csv_lines.parse(
        [Field(name, "string", name) for name in csv_lines.column_names()],
        missing=("",),
    )
    parse_error = F.raise_error(
        F.format_string(
            "Line %d of %s is damaged: %s.", "line_no", "file_name", "reason"
        )
    )
    return records.filter(
        F.when(F.col("reason").isNull(), True).otherwise(parse_error)
    ).drop(*RECORD_COLUMNS)
